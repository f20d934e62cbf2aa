-- Working days and hours per year, 2017-2040, less public holidays.
calendar_days AS (
  SELECT CAST(unnest(generate_series(DATE '2017-01-01', DATE '2040-12-31', INTERVAL 1 DAY)) AS DATE) AS d
),
working_hours AS (
  SELECT CAST(year(d) AS INTEGER) AS year,
         CAST(12 * count(*) FILTER (WHERE isodow(d) <= 5) + 6 * count(*) FILTER (WHERE isodow(d) = 6) AS DOUBLE) AS theatre_hours,
         CAST(12 * count(*) FILTER (WHERE isodow(d) <= 5) AS DOUBLE) AS room_hours
  FROM calendar_days WHERE d NOT IN (SELECT holiday_date FROM holidays WHERE holiday_date IS NOT NULL)
  GROUP BY 1
)

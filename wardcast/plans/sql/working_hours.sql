-- Theatre hours (12 per weekday, 6 per Saturday) and room hours (12 per weekday) per year.
WITH d AS (
  SELECT CAST(unnest(generate_series(DATE '2017-01-01', DATE '2040-12-31', INTERVAL 1 DAY)) AS DATE) AS d
), w AS (
  SELECT d FROM d WHERE d NOT IN (SELECT holiday_date FROM holidays WHERE holiday_date IS NOT NULL)
)
SELECT CAST(year(d) AS INTEGER) AS year,
       CAST(12 * count(*) FILTER (WHERE isodow(d) <= 5) + 6 * count(*) FILTER (WHERE isodow(d) = 6) AS DOUBLE) AS theatre_hours,
       CAST(12 * count(*) FILTER (WHERE isodow(d) <= 5) AS DOUBLE) AS room_hours
FROM w GROUP BY 1

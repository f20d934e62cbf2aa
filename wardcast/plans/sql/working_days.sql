-- Weekdays and Saturdays per year 2017-2040 that are not holidays.
WITH d AS (
  SELECT CAST(unnest(generate_series(DATE '2017-01-01', DATE '2040-12-31', INTERVAL 1 DAY)) AS DATE) AS d
), w AS (
  SELECT d FROM d WHERE d NOT IN (SELECT holiday_date FROM holidays WHERE holiday_date IS NOT NULL)
)
SELECT CAST(year(d) AS INTEGER) AS year,
       CAST(count(*) FILTER (WHERE isodow(d) <= 5) AS INTEGER) AS weekdays,
       CAST(count(*) FILTER (WHERE isodow(d) = 6) AS INTEGER) AS saturdays
FROM w GROUP BY 1

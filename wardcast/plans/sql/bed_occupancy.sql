-- Beds occupied on each date of a year, summed up per care level and in all.
WITH stays AS (
  SELECT DISTINCT * FROM discharges WHERE activity_type = 1 AND discharge_date >= admit_date
), taken AS (
  SELECT CAST(unnest(generate_series(admit_date, greatest(discharge_date - 1, admit_date), INTERVAL 1 DAY)) AS DATE) AS date, care_level FROM stays
), counted AS (
  SELECT date, care_level, count(*) AS beds FROM taken GROUP BY ALL
  UNION ALL SELECT date, 'Total', count(*) FROM taken GROUP BY ALL
), years AS (
  SELECT DISTINCT year(date) AS year, care_level FROM counted
), dates AS (
  SELECT year, care_level, CAST(unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY)) AS DATE) AS date FROM years
), filled AS (
  SELECT d.*, coalesce(c.beds, 0) AS beds FROM dates d LEFT JOIN counted c ON c.date = d.date AND c.care_level = d.care_level
)
SELECT CAST(year AS INTEGER) AS year, care_level, CAST(sum(beds) AS BIGINT) AS bed_days, avg(beds) AS mean_beds,
       quantile_cont(CAST(beds AS DOUBLE), 0.95) AS p95_beds, max(beds) AS peak_beds, arg_min(date, (-beds, date)) AS peak_date,
       quantile_cont(CAST(beds AS DOUBLE), 0.95) / avg(beds) AS factor
FROM filled GROUP BY year, care_level

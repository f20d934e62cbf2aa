-- Projected inpatient cases beside the patients really discharged, 2017 to 2024.
-- uses: beds, cases
WITH c AS (SELECT tracer_code, year, cases FROM pathway_cases WHERE pathway = 'hospitalizados' AND year BETWEEN 2017 AND 2024),
m AS (SELECT group_code, year, patients, discharges FROM discharge_metrics WHERE year BETWEEN 2017 AND 2024),
grid AS (
  SELECT tracer_code, CAST(y.range AS INTEGER) AS year
  FROM (SELECT tracer_code FROM c UNION SELECT group_code FROM m) t, range(2017, 2025) y
)
SELECT g.tracer_code, g.year, coalesce(c.cases, 0.0) AS cases, CAST(coalesce(m.patients, 0) AS BIGINT) AS patients,
       CAST(coalesce(m.discharges, 0) AS BIGINT) AS discharges,
       CASE WHEN c.cases <> 0 THEN coalesce(m.patients, 0) / c.cases END AS ratio
FROM grid g LEFT JOIN c ON c.tracer_code = g.tracer_code AND c.year = g.year
LEFT JOIN m ON m.group_code = g.tracer_code AND m.year = g.year

-- Bed plan on the previous census edition beside that on the current one.
-- uses: beds, editions
WITH old_catchment AS (
  SELECT i.tracer_code, e.year, sum(coalesce(r.rate * e.previous_insured, 0)) AS cases
  FROM catchment_items i JOIN rates r USING (tracer_code)
  JOIN insured_editions e ON e.cohort = r.cohort AND e.stratum = i.stratum
  WHERE r.rate IS NOT NULL GROUP BY ALL
),
old_cases AS (
  SELECT r.tracer_code, y.year, coalesce(o.cases, 0) * r.take_on_share * r.inpatient_share AS cases
  FROM rates r CROSS JOIN (SELECT range AS year FROM range(2017, 2036)) y
  LEFT JOIN old_catchment o ON o.tracer_code = r.tracer_code AND o.year = y.year
  WHERE r.kind = 'rate'
  UNION ALL
  SELECT s.tracer_code, s.year, s.cases * r.inpatient_share
  FROM supply_capped_cases s JOIN rates r USING (tracer_code) WHERE s.year <= 2035
),
old_plan AS (
  SELECT o.tracer_code, CAST(o.year AS INTEGER) AS year, o.cases, o.cases * s.per_patient * s.mean_stay / 365.25 * 1.25 AS beds
  FROM old_cases o LEFT JOIN discharge_period_summary s ON s.group_code = o.tracer_code AND s.period = 'total'
  WHERE o.year IN (2025, 2030, 2040)
    AND o.tracer_code IN (SELECT tracer_code FROM old_cases WHERE year = 2025 AND cases > 0)
)
SELECT tracer_code, year, o.cases AS previous_cases, n.cases, o.beds AS previous_beds, n.beds,
       n.beds / nullif(o.beds, 0) - 1 AS change
FROM old_plan o FULL JOIN bed_demand n USING (tracer_code, year)

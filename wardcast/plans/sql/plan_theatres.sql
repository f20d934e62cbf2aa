-- Inpatient theatres per tracer and planning year, plus a grossed-up total.
-- uses: theatres, cases, calendar
WITH t AS (
  SELECT c.tracer_code, c.year, c.cases, o.p75 AS ops_per_patient, d.p75_hours,
         c.cases * o.p75 AS operations, c.cases * o.p75 * d.p75_hours AS hours,
         c.cases * o.p75 * d.p75_hours / w.theatre_hours AS theatres
  FROM pathway_cases c
  LEFT JOIN operations_per_patient o ON o.group_code = c.tracer_code AND o.year = 2024
  LEFT JOIN duration_percentile d ON d.group_code = c.tracer_code
  LEFT JOIN working_hours w ON w.year = c.year
  WHERE c.pathway = 'quirurgicos' AND c.year IN (2025, 2030, 2040)
)
SELECT * FROM t
UNION ALL
SELECT 'Total', year, NULL, NULL, NULL, NULL, NULL, sum(theatres) / 0.75 FROM t GROUP BY year

-- 2040 audit per tracer with theatres: the case funnel beside the theatre factors, then the sums.
-- uses: theatres, cases, calendar
WITH t AS (
  SELECT r.tracer_code,
         CASE WHEN r.kind = 'rate' AND r.rate IS NOT NULL THEN p.census_persons END AS national_persons,
         e.census_cases,
         CASE WHEN r.kind = 'rate' AND r.rate IS NOT NULL THEN s.pooled_share END AS insured_share,
         e.insured_cases,
         CASE WHEN r.kind = 'rate' AND r.rate IS NOT NULL THEN c.catchment_cases END AS catchment_cases,
         CASE WHEN r.kind = 'supply_capped' THEN r.value WHEN r.rate IS NOT NULL THEN c.taken_cases END AS taken_cases,
         trim(r.surgical_specialty) AS surgical_specialty, r.surgical_share, k.cases,
         o.p75 AS ops_per_patient, k.cases * o.p75 AS operations, d.p75_hours AS hours_per_operation,
         k.cases * o.p75 * d.p75_hours AS hours, CAST(w.theatre_hours AS DOUBLE) AS working_hours,
         k.cases * o.p75 * d.p75_hours / w.theatre_hours AS theatres
  FROM pathway_cases k JOIN rates r USING (tracer_code)
  LEFT JOIN project_insured p ON p.cohort = r.cohort AND p.stratum = 'Pais' AND p.year = 2040
  LEFT JOIN insured_share s ON s.cohort = r.cohort AND s.stratum = 'Pais'
  LEFT JOIN expected_cases e ON e.tracer_code = r.tracer_code AND e.stratum = 'Pais' AND e.year = 2040
  LEFT JOIN catchment_cases c ON c.tracer_code = r.tracer_code AND c.year = 2040
  LEFT JOIN operations_per_patient o ON o.group_code = r.tracer_code AND o.year = 2024
  LEFT JOIN duration_percentile d ON d.group_code = r.tracer_code
  LEFT JOIN working_hours w ON w.year = 2040
  WHERE k.pathway = 'quirurgicos' AND k.year = 2040
)
SELECT * FROM t
UNION ALL BY NAME SELECT 'Subtotal' AS tracer_code, sum(theatres) AS theatres FROM t
UNION ALL BY NAME SELECT 'Total' AS tracer_code, sum(theatres) / 0.75 AS theatres FROM t

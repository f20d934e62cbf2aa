-- 2040 audit of cath labs and day-surgery theatres: the case funnel beside the room factors.
-- uses: cases, calendar
WITH t AS (
  SELECT 'cath_lab' AS service, r.tracer_code, r.cathlab_share AS share, k.cases, r.cathlab_hours AS hours_per_case
  FROM pathway_cases k JOIN rates r USING (tracer_code)
  WHERE k.pathway = 'hmd' AND k.year = 2040 AND r.cathlab_share > 0
  UNION ALL
  SELECT 'day_surgery' AS service, r.tracer_code, r.day_surgery_share AS share, k.cases, r.day_surgery_hours AS hours_per_case
  FROM pathway_cases k JOIN rates r USING (tracer_code)
  WHERE k.pathway = 'cma' AND k.year = 2040 AND r.day_surgery_share > 0
)
SELECT t.service, t.tracer_code,
       CASE WHEN r.kind = 'rate' AND r.rate IS NOT NULL THEN p.census_persons END AS national_persons,
       e.census_cases,
       CASE WHEN r.kind = 'rate' AND r.rate IS NOT NULL THEN s.pooled_share END AS insured_share,
       e.insured_cases,
       CASE WHEN r.kind = 'rate' AND r.rate IS NOT NULL THEN c.catchment_cases END AS catchment_cases,
       CASE WHEN r.kind = 'supply_capped' THEN r.value WHEN r.rate IS NOT NULL THEN c.taken_cases END AS taken_cases,
       t.share, t.cases, t.hours_per_case, t.cases * t.hours_per_case AS hours,
       CAST(w.theatre_hours AS DOUBLE) AS working_hours, t.cases * t.hours_per_case / w.theatre_hours AS rooms
FROM t JOIN rates r USING (tracer_code)
LEFT JOIN project_insured p ON p.cohort = r.cohort AND p.stratum = 'Pais' AND p.year = 2040
LEFT JOIN insured_share s ON s.cohort = r.cohort AND s.stratum = 'Pais'
LEFT JOIN expected_cases e ON e.tracer_code = r.tracer_code AND e.stratum = 'Pais' AND e.year = 2040
LEFT JOIN catchment_cases c ON c.tracer_code = r.tracer_code AND c.year = 2040
LEFT JOIN working_hours w ON w.year = 2040

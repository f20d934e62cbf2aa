-- 2040 audit per tracer with beds: the case funnel beside the bed factors.
-- uses: beds
WITH f AS (
  SELECT r.tracer_code,
         CASE WHEN r.kind = 'rate' AND r.rate IS NOT NULL THEN p.census_persons END AS national_persons,
         e.census_cases,
         CASE WHEN r.kind = 'rate' AND r.rate IS NOT NULL THEN s.pooled_share END AS insured_share,
         e.insured_cases,
         CASE WHEN r.kind = 'rate' AND r.rate IS NOT NULL THEN c.catchment_cases END AS catchment_cases,
         CASE WHEN r.kind = 'supply_capped' THEN r.value WHEN r.rate IS NOT NULL THEN c.taken_cases END AS taken_cases
  FROM rates r
  LEFT JOIN project_insured p ON p.cohort = r.cohort AND p.stratum = 'Pais' AND p.year = 2040
  LEFT JOIN insured_share s ON s.cohort = r.cohort AND s.stratum = 'Pais'
  LEFT JOIN expected_cases e ON e.tracer_code = r.tracer_code AND e.stratum = 'Pais' AND e.year = 2040
  LEFT JOIN catchment_cases c ON c.tracer_code = r.tracer_code AND c.year = 2040
)
SELECT d.tracer_code, f.national_persons, f.census_cases, f.insured_share, f.insured_cases, f.catchment_cases,
       f.taken_cases, d.cases AS inpatient_cases, d.per_patient, d.mean_stay, d.discharges, d.bed_days, d.beds
FROM bed_demand d LEFT JOIN f USING (tracer_code) WHERE d.year = 2040

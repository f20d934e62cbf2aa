-- Case stage: yearly rates, expected cases per stratum, catchment and take-on
-- share, supply-capped counts and the care-pathway fan-out.
-- uses: population
rates AS (
  SELECT trim(split_part(tracer, ' - ', 1)) AS tracer_code, tracer, cohort, catchment, take_on_share,
         inpatient_share, surgical_share, cathlab_share, day_surgery_share, surgical_specialty,
         cathlab_hours, day_surgery_hours,
         CASE WHEN statistic = 'Acotado por oferta' THEN 'supply_capped' ELSE 'rate' END AS kind,
         TRY_CAST(trim(cases_per_100k) AS DOUBLE) AS value,
         CASE WHEN statistic = 'Acotado por oferta' THEN NULL
              WHEN statistic = 'Prevalencia' THEN TRY_CAST(trim(cases_per_100k) AS DOUBLE) / 100000 / 5
              ELSE TRY_CAST(trim(cases_per_100k) AS DOUBLE) / 100000 END AS rate
  FROM tracers
),
expected_cases AS (
  SELECT r.tracer_code, p.stratum, p.year, p.census_persons, p.insured_persons,
         r.rate * p.census_persons AS census_cases, r.rate * p.insured_persons AS insured_cases
  FROM rates r JOIN project_insured p ON p.cohort = r.cohort
  WHERE r.kind = 'rate' AND r.rate IS NOT NULL
),
catchment_items AS (
  SELECT tracer_code, trim(item) AS stratum
  FROM (SELECT tracer_code, unnest(string_split(catchment, ',')) AS item FROM rates WHERE kind = 'rate')
),
catchment_sums AS (
  SELECT i.tracer_code, e.year, sum(coalesce(e.insured_cases, 0)) AS cases
  FROM catchment_items i JOIN expected_cases e ON e.tracer_code = i.tracer_code AND e.stratum = i.stratum
  GROUP BY ALL
),
catchment_cases AS (
  SELECT r.tracer_code, y.year, coalesce(s.cases, 0) AS catchment_cases,
         coalesce(s.cases, 0) * r.take_on_share AS taken_cases
  FROM rates r CROSS JOIN (SELECT range AS year FROM range(2017, 2041)) y
  LEFT JOIN catchment_sums s ON s.tracer_code = r.tracer_code AND s.year = y.year
  WHERE r.kind = 'rate'
),
supply_capped_cases AS (
  SELECT tracer_code, 'Acotado por oferta' AS stratum, range AS year, value AS cases
  FROM rates CROSS JOIN range(2017, 2041)
  WHERE kind = 'supply_capped' AND value IS NOT NULL
),
case_base AS (
  SELECT tracer_code, year, taken_cases AS base FROM catchment_cases
  UNION ALL SELECT tracer_code, year, cases FROM supply_capped_cases
),
pathway_raw AS (
  SELECT b.tracer_code, b.year, x.pathway, x.cases
  FROM case_base b JOIN rates r USING (tracer_code),
  LATERAL (SELECT * FROM (VALUES
    ('area_de_influencia', b.base),
    ('hospitalizados', b.base * r.inpatient_share),
    ('UCI', b.base * r.inpatient_share * 0.21),
    ('UTI', b.base * r.inpatient_share * 0.42),
    ('medias', b.base * r.inpatient_share * 0.37),
    ('quirurgicos', b.base * r.surgical_share),
    ('CV', CASE WHEN trim(r.surgical_specialty) = 'CV' THEN b.base * r.surgical_share END),
    ('CT', CASE WHEN trim(r.surgical_specialty) = 'CT' THEN b.base * r.surgical_share END),
    ('hmd', b.base * r.cathlab_share),
    ('cma', b.base * r.day_surgery_share)) t(pathway, cases)) x
  WHERE x.cases IS NOT NULL
),
pathway_cases AS (
  SELECT tracer_code, pathway, CAST(year AS INTEGER) AS year, cases FROM pathway_raw w
  WHERE pathway = 'area_de_influencia'
     OR EXISTS (SELECT 1 FROM pathway_raw v WHERE v.tracer_code = w.tracer_code AND v.pathway = w.pathway
                AND v.year = 2025 AND v.cases > 0)
)

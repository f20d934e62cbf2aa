-- Bed history stage: diagnosis regrouping by contained-code rules, discharge
-- metrics per tracer group and year, and the pooled 2019-2023 summary.
-- uses: codes, cases
regroup_diagnoses AS (
  SELECT * FROM regrouped WHERE code IN (SELECT upper(trim(dx)) FROM discharges WHERE dx IS NOT NULL)
),
group_discharges AS (
  SELECT g.group_code, d.* FROM discharges d JOIN regroup_diagnoses g ON g.code = upper(trim(d.dx))
  WHERE g.is_tracer
),
discharge_metrics AS (
  SELECT group_code, discharge_year AS year, count(*) AS discharges,
         count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) AS patients,
         CAST(sum(los_days) AS BIGINT) AS bed_days
  FROM group_discharges GROUP BY ALL
),
period_groups AS (
  SELECT DISTINCT group_code FROM group_discharges WHERE discharge_year BETWEEN 2019 AND 2023
),
period_total AS (
  SELECT group_code, 'total' AS period, count(*) AS discharges,
         count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) AS patients,
         CAST(sum(los_days) AS BIGINT) AS bed_days
  FROM group_discharges WHERE discharge_year BETWEEN 2019 AND 2023 GROUP BY ALL
),
discharge_period_summary AS (
  SELECT g.group_code, CAST(y.year AS VARCHAR) AS period,
         CAST(coalesce(m.discharges, 0) AS BIGINT) AS discharges, CAST(coalesce(m.patients, 0) AS BIGINT) AS patients,
         CAST(coalesce(m.bed_days, 0) AS BIGINT) AS bed_days,
         CAST(NULL AS DOUBLE) AS per_patient, CAST(NULL AS DOUBLE) AS mean_stay
  FROM period_groups g CROSS JOIN (SELECT range AS year FROM range(2019, 2024)) y
  LEFT JOIN discharge_metrics m ON m.group_code = g.group_code AND m.year = y.year
  UNION ALL
  SELECT group_code, period, CAST(discharges AS BIGINT), CAST(patients AS BIGINT), bed_days,
         discharges / patients, bed_days / discharges
  FROM period_total
),
bed_demand AS (
  SELECT c.tracer_code, c.year, c.cases, s.per_patient, s.mean_stay,
         c.cases * s.per_patient AS discharges, c.cases * s.per_patient * s.mean_stay AS bed_days,
         c.cases * s.per_patient * s.mean_stay / 365.25 * 1.25 AS beds
  FROM pathway_cases c
  LEFT JOIN discharge_period_summary s ON s.group_code = c.tracer_code AND s.period = 'total'
  WHERE c.pathway = 'hospitalizados' AND c.year IN (2025, 2030, 2040)
)

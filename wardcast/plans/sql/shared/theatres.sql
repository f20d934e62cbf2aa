-- Theatre history: durations, tracer operations, operations per patient and
-- the 75th-percentile theatre time per tracer group.
-- uses: codes
surgery_rows AS (
  SELECT s.*,
         CASE WHEN regexp_matches(op_date, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(op_date AS DATE) END AS op_day,
         CASE WHEN regexp_matches(total_time, '(^|\s)(\d+):([0-5]\d):([0-5]\d)(\s|$)') THEN
           CAST(regexp_extract(total_time, '(\d+):([0-5]\d):([0-5]\d)', 1) AS DOUBLE)
           + CAST(regexp_extract(total_time, '(\d+):([0-5]\d):([0-5]\d)', 2) AS DOUBLE) / 60
           + CAST(regexp_extract(total_time, '(\d+):([0-5]\d):([0-5]\d)', 3) AS DOUBLE) / 3600 END AS hours,
         trim(surgery_type) = 'AMBULATORIA' AS is_day_case
  FROM surgeries s
),
tracer_operations AS (
  SELECT r.*, g.group_code FROM surgery_rows r JOIN regrouped g ON g.code = upper(trim(r.dx))
  WHERE g.is_tracer AND NOT r.is_day_case
),
operations_per_patient AS (
  SELECT surgery_year AS year, group_code, count(*) AS n_patients, avg(ops) AS mean, stddev_samp(ops) AS std,
         min(ops) AS min, quantile_cont(ops, 0.25) AS p25, quantile_cont(ops, 0.5) AS p50,
         quantile_cont(ops, 0.75) AS p75, max(ops) AS max
  FROM (SELECT surgery_year, group_code, patient_id, count(*) AS ops FROM tracer_operations
        WHERE op_day IS NOT NULL AND patient_id IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
),
duration_percentile AS (
  SELECT group_code, count(*) AS n, quantile_cont(hours, 0.75) AS p75_hours
  FROM tracer_operations WHERE hours IS NOT NULL GROUP BY group_code
)

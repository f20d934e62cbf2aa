-- Faults of every history table per check and year, beside all rows of the year.
-- uses: support
WITH known AS (
  SELECT patient_id FROM discharges UNION SELECT patient_id FROM surgeries
  UNION SELECT patient_id FROM visits UNION SELECT patient_id FROM emergency_visits
)
SELECT 'discharges' AS source, 'repeated' AS "check", discharge_year AS year, CAST(count(*) - count(DISTINCT discharge_id) AS BIGINT) AS faulty, count(*) AS total FROM discharges GROUP BY ALL
UNION ALL SELECT 'discharges', 'no_patient', discharge_year, count(*) FILTER (patient_id IS NULL), count(*) FROM discharges GROUP BY ALL
UNION ALL SELECT 'discharges', 'no_diagnosis', discharge_year, count(*) FILTER (dx IS NULL), count(*) FROM discharges GROUP BY ALL
UNION ALL SELECT 'discharges', 'ends_early', discharge_year, count(*) FILTER (discharge_date < admit_date), count(*) FROM discharges GROUP BY ALL
UNION ALL SELECT 'discharges', 'stay_differs', discharge_year, count(*) FILTER (los_days IS DISTINCT FROM discharge_date - admit_date), count(*) FROM discharges GROUP BY ALL
UNION ALL SELECT 'surgeries' AS source, 'repeated' AS "check", surgery_year AS year, CAST(count(*) - count(DISTINCT surgery_id) AS BIGINT) AS faulty, count(*) AS total FROM surgeries GROUP BY ALL
UNION ALL SELECT 'surgeries', 'no_patient', surgery_year, count(*) FILTER (patient_id IS NULL), count(*) FROM surgeries GROUP BY ALL
UNION ALL SELECT 'surgeries', 'no_date', surgery_year, count(*) FILTER (NOT coalesce(regexp_matches(op_date, '^\d{4}-\d{2}-\d{2}$') AND TRY_CAST(op_date AS DATE) IS NOT NULL, false)), count(*) FROM surgeries GROUP BY ALL
UNION ALL SELECT 'surgeries', 'no_duration', surgery_year, count(*) FILTER (NOT coalesce(regexp_matches(total_time, '(^|\s)(\d+):([0-5]\d):([0-5]\d)(\s|$)'), false)), count(*) FROM surgeries GROUP BY ALL
UNION ALL SELECT 'visits' AS source, 'repeated' AS "check", visit_year AS year, CAST(count(*) - count(DISTINCT visit_id) AS BIGINT) AS faulty, count(*) AS total FROM visits GROUP BY ALL
UNION ALL SELECT 'visits', 'no_patient', visit_year, count(*) FILTER (patient_id IS NULL), count(*) FROM visits GROUP BY ALL
UNION ALL SELECT 'visits', 'unknown_clinic', visit_year, count(*) FILTER (kind = 'medical' AND visit_id IN (SELECT visit_id FROM medical_visits WHERE specialty IS NULL)), count(*) FROM visits GROUP BY ALL
UNION ALL SELECT 'exams' AS source, 'repeated' AS "check", exam_year AS year, CAST(count(*) - count(DISTINCT exam_id) AS BIGINT) AS faulty, count(*) AS total FROM exams GROUP BY ALL
UNION ALL SELECT 'exams', 'no_patient', exam_year, count(*) FILTER (patient_id IS NULL), count(*) FROM exams GROUP BY ALL
UNION ALL SELECT 'exams', 'no_setting', exam_year, count(*) FILTER (exam_id IN (SELECT exam_id FROM exam_rows WHERE setting IS NULL)), count(*) FROM exams GROUP BY ALL
UNION ALL SELECT 'exams', 'unknown_patient', exam_year, count(*) FILTER (patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM known WHERE patient_id IS NOT NULL)), count(*) FROM exams GROUP BY ALL
UNION ALL SELECT 'emergency_visits' AS source, 'repeated' AS "check", visit_year AS year, CAST(count(*) - count(DISTINCT er_visit_id) AS BIGINT) AS faulty, count(*) AS total FROM emergency_visits GROUP BY ALL
UNION ALL SELECT 'emergency_visits', 'no_patient', visit_year, count(*) FILTER (patient_id IS NULL), count(*) FROM emergency_visits GROUP BY ALL
UNION ALL SELECT 'emergency_visits', 'no_triage', visit_year, count(*) FILTER (coalesce(trim(triage), '') NOT IN ('C1', 'C2', 'C3', 'C4', 'C5')), count(*) FROM emergency_visits GROUP BY ALL

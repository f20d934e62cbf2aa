-- Per patient and year: bed-days, medical visits, emergency visits and exam rows.
WITH r AS (
  SELECT patient_id, CAST(year(discharge_date) AS INTEGER) AS year,
         CASE WHEN discharge_date - admit_date = 0 THEN 1 ELSE discharge_date - admit_date END AS bed_days,
         0 AS visits, 0 AS er_visits, 0 AS exam_rows
  FROM discharges WHERE activity_type = 1
  UNION ALL SELECT patient_id, visit_year, 0, 1, 0, 0 FROM visits WHERE kind = 'medical'
  UNION ALL SELECT patient_id, visit_year, 0, 0, 1, 0 FROM emergency_visits
  UNION ALL SELECT patient_id, exam_year, 0, 0, 0, 1 FROM exams
)
SELECT patient_id, year, CAST(sum(bed_days) AS BIGINT) AS bed_days, CAST(sum(visits) AS BIGINT) AS visits,
       CAST(sum(er_visits) AS BIGINT) AS er_visits, CAST(sum(exam_rows) AS BIGINT) AS exam_rows
FROM r WHERE patient_id IS NOT NULL GROUP BY patient_id, year

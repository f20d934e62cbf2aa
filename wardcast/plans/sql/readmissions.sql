-- Inpatient stays per tracer group and year, and those followed by another within 30 days.
-- uses: beds
WITH stays AS (
  SELECT DISTINCT * FROM discharges WHERE activity_type = 1 AND patient_id IS NOT NULL AND discharge_date >= admit_date
),
flagged AS (
  SELECT s.*, EXISTS (SELECT 1 FROM stays n WHERE n.patient_id = s.patient_id AND n.admit_date - s.discharge_date BETWEEN 1 AND 30) AS again
  FROM stays s
)
SELECT g.group_code, CAST(year(s.discharge_date) AS INTEGER) AS year, count(*) AS stays,
       CAST(count_if(again) AS BIGINT) AS readmitted, count_if(again) / count(*) AS share
FROM flagged s JOIN regroup_diagnoses g ON g.code = upper(trim(s.dx)) AND g.is_tracer
GROUP BY ALL

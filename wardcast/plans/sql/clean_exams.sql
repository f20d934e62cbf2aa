-- Exam rows with their care setting; pathology rows without an item are dropped.
SELECT exam_id, feed, patient_id, exam_year AS year, item,
       CASE
         WHEN feed IN ('lab', 'transfusion') AND setting = 'AC' THEN 'inpatient'
         WHEN feed IN ('lab', 'transfusion') AND setting = 'AA' THEN 'outpatient'
         WHEN feed = 'transfusion' AND setting = 'URG' THEN 'emergency'
         WHEN feed = 'pharmacy' AND setting = 'HOSP' THEN 'inpatient'
         WHEN feed = 'pharmacy' AND setting = 'AMB' THEN 'outpatient'
         WHEN feed IN ('imaging', 'pathology') AND setting = 'HOSPITALIZADO' THEN 'inpatient'
         WHEN feed IN ('imaging', 'pathology') AND setting = 'AMBULATORIO' THEN 'outpatient'
         WHEN feed IN ('imaging', 'pathology') AND setting = 'URGENCIA' THEN 'emergency'
       END AS setting,
       CAST(CASE WHEN feed = 'pathology' THEN quantity ELSE 1 END AS DOUBLE) AS amount
FROM exams
WHERE NOT (feed = 'pathology' AND item IS NULL)

-- Describe exams per user by feed, item, setting and year.
WITH c AS (
  SELECT feed, item, exam_year AS year, patient_id,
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
         CASE WHEN feed = 'pathology' THEN quantity ELSE 1 END AS amount
  FROM exams WHERE NOT (feed = 'pathology' AND item IS NULL)
), u AS (
  SELECT feed, item, setting, year, patient_id, sum(coalesce(amount, 0)) AS exams
  FROM c WHERE setting IS NOT NULL AND patient_id IS NOT NULL GROUP BY ALL
)
SELECT feed, item, setting, year, CAST(count(*) AS BIGINT) AS n_users, avg(exams) AS mean, stddev_samp(exams) AS std,
       quantile_cont(exams, 0.75) AS p75, CAST(max(exams) AS DOUBLE) AS max
FROM u GROUP BY feed, item, setting, year

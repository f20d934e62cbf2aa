-- Yearly production per feed: quantity for pathology, inpatient plus outpatient rows for lab and pharmacy.
WITH c AS (
  SELECT feed, exam_year AS year,
         CASE
           WHEN feed IN ('lab', 'transfusion') AND setting = 'AC' THEN 'inpatient'
           WHEN feed IN ('lab', 'transfusion') AND setting = 'AA' THEN 'outpatient'
           WHEN feed = 'pharmacy' AND setting = 'HOSP' THEN 'inpatient'
           WHEN feed = 'pharmacy' AND setting = 'AMB' THEN 'outpatient'
         END AS s,
         CASE WHEN feed = 'pathology' THEN quantity ELSE 1 END AS amount
  FROM exams WHERE NOT (feed = 'pathology' AND item IS NULL)
)
SELECT feed, year,
       CAST(CASE WHEN feed = 'pathology' THEN sum(amount)
                 WHEN feed IN ('lab', 'pharmacy') THEN
                   CASE WHEN count(*) FILTER (WHERE s = 'inpatient') > 0 AND count(*) FILTER (WHERE s = 'outpatient') > 0
                        THEN count(*) FILTER (WHERE s IN ('inpatient', 'outpatient')) END
                 ELSE count(*) END AS DOUBLE) AS produced
FROM c GROUP BY feed, year

-- Per feed, setting and year, the share of the setting's patients found in the exam feed.
-- uses: support
WITH e AS (SELECT DISTINCT feed, setting, year, patient_id FROM exam_rows WHERE setting IS NOT NULL)
SELECT e.feed, e.setting, e.year,
       CAST(count(b.patient_id) AS BIGINT) AS in_both,
       CAST(count(e.patient_id) FILTER (WHERE b.patient_id IS NULL) AS BIGINT) AS only_exams,
       count(b.patient_id) / CAST(any_value(p.patients) AS DOUBLE) AS share
FROM e JOIN base_patients p ON p.setting = e.setting AND p.year = e.year
LEFT JOIN base_ids b ON b.setting = e.setting AND b.year = e.year AND b.patient_id = e.patient_id
GROUP BY ALL

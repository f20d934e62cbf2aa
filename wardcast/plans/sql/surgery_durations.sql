-- Theatre hours from the HH:MM:SS part of each duration text.
SELECT surgery_id, surgery_year,
       CASE WHEN regexp_matches(op_date, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(op_date AS DATE) END AS op_date,
       CASE WHEN regexp_matches(total_time, '(^|\s)(\d+):([0-5]\d):([0-5]\d)(\s|$)') THEN
         CAST(regexp_extract(total_time, '(\d+):([0-5]\d):([0-5]\d)', 1) AS DOUBLE)
         + CAST(regexp_extract(total_time, '(\d+):([0-5]\d):([0-5]\d)', 2) AS DOUBLE) / 60
         + CAST(regexp_extract(total_time, '(\d+):([0-5]\d):([0-5]\d)', 3) AS DOUBLE) / 3600
       END AS hours,
       trim(surgery_type) = 'AMBULATORIA' AS is_day_case
FROM surgeries

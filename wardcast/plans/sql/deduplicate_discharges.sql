-- Distinct full discharge rows with their number of copies.
SELECT discharge_id, discharge_year, dx, patient_id, admit_date, discharge_date, los_days, had_surgery,
       activity_type, care_level, CAST(count(*) AS BIGINT) AS copies
FROM discharges
GROUP BY ALL

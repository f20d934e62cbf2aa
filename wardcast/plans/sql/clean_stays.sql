-- Inpatient stays in days, same-day stays counted as one day.
SELECT discharge_id, patient_id, CAST(year(discharge_date) AS INTEGER) AS year,
       CAST(CASE WHEN discharge_date - admit_date = 0 THEN 1 ELSE discharge_date - admit_date END AS INTEGER) AS stay_days
FROM discharges WHERE activity_type = 1

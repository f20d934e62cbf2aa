-- Discharges, patients, bed-days and ratios per tracer group and year.
-- uses: beds
SELECT group_code, year, CAST(discharges AS BIGINT) AS discharges, CAST(patients AS BIGINT) AS patients, bed_days,
       discharges / patients AS per_patient, bed_days / discharges AS mean_stay
FROM discharge_metrics

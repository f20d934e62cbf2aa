-- Yearly 2019-2023 discharge counts beside the pooled metrics per tracer group.
-- uses: beds
SELECT group_code, period, discharges, patients, bed_days, per_patient, mean_stay FROM discharge_period_summary

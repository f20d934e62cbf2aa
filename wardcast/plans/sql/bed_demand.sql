-- Projected discharges, bed-days and beds per tracer and planning year.
-- uses: beds
SELECT tracer_code, year, cases, per_patient, mean_stay, discharges, bed_days, beds FROM bed_demand

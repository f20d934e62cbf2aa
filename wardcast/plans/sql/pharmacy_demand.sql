-- Projected pharmacy prescriptions per planning year.
-- uses: support
SELECT CAST(year AS INTEGER) AS year, bed_days, per_bed_day, medical_visits, c1_c3, c4_c5,
       bed_days * per_bed_day + 3 * medical_visits + 3 * c1_c3 + 1 * c4_c5 AS prescriptions
FROM pharmacy_demand

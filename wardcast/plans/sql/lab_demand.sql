-- Projected laboratory exams per planning year.
-- uses: support
SELECT CAST(year AS INTEGER) AS year, bed_days, per_bed_day, medical_visits, er_visits,
       bed_days * per_bed_day + 3 * medical_visits + 2.5 * er_visits AS exams
FROM lab_demand

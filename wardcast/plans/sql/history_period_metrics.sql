-- Discharge metrics per tracer group, counted anew for every range of history years.
-- uses: beds
SELECT d.group_code, f.year AS first_year, l.year AS last_year, count(*) AS discharges,
       count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) AS patients,
       CAST(sum(los_days) AS BIGINT) AS bed_days,
       count(*) / (count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END)) AS per_patient,
       sum(los_days) / count(*) AS mean_stay
FROM (SELECT DISTINCT discharge_year AS year FROM discharges) f
JOIN (SELECT DISTINCT discharge_year AS year FROM discharges) l ON f.year <= l.year
JOIN group_discharges d ON d.discharge_year BETWEEN f.year AND l.year
GROUP BY ALL

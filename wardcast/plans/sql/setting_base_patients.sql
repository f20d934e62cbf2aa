-- Distinct patients per care setting and year, a null id counting once.
WITH spec AS (
  SELECT upper(strip_accents(trim(specialty))) AS k FROM portfolio WHERE kind = 'medical' GROUP BY 1
), rows AS (
  SELECT 'inpatient' AS setting, CAST(year(discharge_date) AS INTEGER) AS year, patient_id FROM discharges WHERE activity_type = 1
  UNION ALL
  SELECT 'outpatient', visit_year, patient_id FROM visits WHERE kind = 'medical'
  UNION ALL
  SELECT 'emergency', visit_year, patient_id FROM emergency_visits
)
SELECT setting, year, CAST(count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS patients
FROM rows GROUP BY setting, year

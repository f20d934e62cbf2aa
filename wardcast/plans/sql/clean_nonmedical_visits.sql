-- Attended non-medical consultations and follow-ups, by profession.
SELECT visit_id, patient_id, visit_date, visit_year AS year, trim(professional) AS specialty
FROM visits
WHERE kind = 'nonmedical' AND (contains(coverage, 'CONSULTA') OR contains(coverage, 'CONTROL'))
  AND status IN ('ASISTENTE', 'ASISTENTE S/RCE')

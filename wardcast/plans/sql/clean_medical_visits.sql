-- Medical visits with the clinic mapped onto a medical portfolio specialty.
WITH spec AS (
  SELECT upper(strip_accents(trim(specialty))) AS k, min(trim(specialty)) AS specialty
  FROM portfolio WHERE kind = 'medical' GROUP BY 1
), v AS (
  SELECT visit_id, patient_id, visit_date, visit_year AS year,
         regexp_replace(regexp_replace(upper(strip_accents(trim(unit_desc))), '^POLI ', ''), ' (ADULTO|INFANTIL)$', '') AS k
  FROM visits WHERE kind = 'medical'
)
SELECT visit_id, patient_id, visit_date, year, spec.specialty FROM v LEFT JOIN spec ON v.k = spec.k

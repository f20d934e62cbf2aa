-- Consultation rooms per medical specialty and planning year.
-- uses: outpatient, calendar
WITH p AS (
  SELECT specialty, year, sum(patients) AS patients FROM specialty_patients
  WHERE kind = 'medical' AND patient_group IN (1, 2) AND year IN (2025, 2030, 2040) GROUP BY ALL
)
SELECT p.specialty, p.year, p.patients, coalesce(d.p75, 1.0) AS visits_per_patient,
       p.patients * coalesce(d.p75, 1.0) AS visits, p.patients * coalesce(d.p75, 1.0) * 0.5 AS hours,
       p.patients * coalesce(d.p75, 1.0) * 0.5 / w.room_hours AS rooms
FROM p LEFT JOIN visit_distribution d USING (specialty) LEFT JOIN working_hours w USING (year)

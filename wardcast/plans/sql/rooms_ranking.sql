-- Medical specialties ranked by consultation rooms needed in 2040.
-- uses: outpatient, calendar
WITH p AS (
  SELECT specialty, sum(patients) AS patients FROM specialty_patients
  WHERE kind = 'medical' AND patient_group IN (1, 2) AND year = 2040 GROUP BY ALL
), r AS (
  SELECT p.specialty, p.patients * coalesce(d.p75, 1.0) * 0.5 / w.room_hours AS rooms
  FROM p LEFT JOIN visit_distribution d USING (specialty) LEFT JOIN working_hours w ON w.year = 2040
)
SELECT CAST(row_number() OVER (ORDER BY rooms DESC NULLS LAST, specialty) AS INTEGER) AS rank, specialty, rooms FROM r

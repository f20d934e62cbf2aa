-- Projected patients per specialty, patient group and year, without overlap removal.
-- uses: outpatient
SELECT kind, specialty, patient_group, year, patients FROM specialty_patients

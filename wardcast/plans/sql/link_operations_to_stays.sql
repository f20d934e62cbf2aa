-- Each operation with the stay of the same patient that it fell in.
-- uses: theatres
WITH o AS (SELECT DISTINCT surgery_id, patient_id, op_day, hours FROM surgery_rows),
d AS (SELECT DISTINCT patient_id, discharge_id, admit_date, discharge_date, upper(trim(dx)) AS stay_dx FROM discharges)
SELECT o.surgery_id, o.op_day AS op_date, o.hours, count(d.discharge_id) OVER (PARTITION BY o.surgery_id) AS stays,
       d.discharge_id, d.admit_date, d.discharge_date, d.stay_dx
FROM o LEFT JOIN d ON d.patient_id = o.patient_id AND o.op_day BETWEEN d.admit_date AND d.discharge_date
QUALIFY row_number() OVER (PARTITION BY o.surgery_id ORDER BY d.admit_date DESC NULLS LAST, d.discharge_id) = 1

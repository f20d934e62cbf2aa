-- Insured cases over each tracer's catchment, before and after the take-on share.
-- uses: cases
SELECT tracer_code, CAST(year AS INTEGER) AS year, catchment_cases, taken_cases FROM catchment_cases

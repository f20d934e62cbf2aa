-- Expected cases per tracer, stratum and year.
-- uses: cases
SELECT tracer_code, stratum, CAST(year AS INTEGER) AS year, census_persons, insured_persons, census_cases, insured_cases
FROM expected_cases

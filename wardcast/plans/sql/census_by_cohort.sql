-- Census persons by cohort, stratum and year, the full grid.
-- uses: population
SELECT cohort, stratum, CAST(year AS INTEGER) AS year, persons FROM census_by_cohort

-- Projected insured population: census projection times pooled insured share.
-- uses: population
SELECT cohort, stratum, CAST(year AS INTEGER) AS year, census_persons, pooled_share, insured_persons FROM project_insured

-- Insured persons by cohort, stratum and year on the insurer's age-band predicates.
-- uses: population
SELECT cohort, stratum, year, persons FROM insured_by_cohort

-- Yearly and pooled insured share per cohort and stratum, with borrowing.
-- uses: population
SELECT cohort, stratum, share_2018, share_2019, share_2020, share_2021, share_2022, pooled_share FROM insured_share

-- Row counts and beneficiary sums per stored attribute combination.
SELECT month_stamp, holder_type, bracket, sex, age_band, nationality, region, commune,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(beneficiaries) AS BIGINT) AS beneficiaries
FROM insured_rolls
GROUP BY ALL

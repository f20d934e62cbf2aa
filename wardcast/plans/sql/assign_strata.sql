-- Every planning stratum of each census commune.
-- uses: population
SELECT commune_code, stratum, level FROM strata

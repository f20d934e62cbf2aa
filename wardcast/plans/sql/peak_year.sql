-- The history year with the most emergency visits per insured child in the planning district.
-- uses: emergency
SELECT CAST(year AS INTEGER) AS year, CAST(visits AS BIGINT) AS visits, CAST(insured AS BIGINT) AS insured, rate FROM peak_year

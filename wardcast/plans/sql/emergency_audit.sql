-- 2040 audit of emergency visits per child cohort, with the source of each factor.
-- uses: emergency
SELECT d.cohort, CAST(p.census_persons AS BIGINT) AS census_persons, p.pooled_share AS insured_share, d.population,
       CASE WHEN d.cohort = 'entre_15_y_18' THEN 'expert' ELSE 'peak_year' END AS criterion,
       CAST(CASE WHEN d.cohort <> 'entre_15_y_18' THEN k.year END AS INTEGER) AS peak_year,
       CASE WHEN d.cohort <> 'entre_15_y_18' THEN k.visits END AS peak_visits,
       CAST(CASE WHEN d.cohort <> 'entre_15_y_18' THEN k.insured END AS BIGINT) AS peak_insured,
       CAST(d.user_share AS DOUBLE) AS user_share, d.population * d.user_share AS patients,
       CAST(d.visits_each AS DOUBLE) AS visits_each, d.population * d.user_share * d.visits_each AS visits
FROM emergency_demand d
JOIN project_insured p ON p.cohort = d.cohort AND p.year = d.year AND p.stratum = 'Distrito Norte'
LEFT JOIN peak_year k ON TRUE
WHERE d.year = 2040 AND d.population IS NOT NULL AND d.user_share IS NOT NULL

-- Projected emergency patients and visits by child cohort and planning year.
-- uses: emergency
SELECT cohort, CAST(year AS INTEGER) AS year, population, CAST(user_share AS DOUBLE) AS user_share,
       CAST(visits_each AS DOUBLE) AS visits_each,
       population * user_share AS patients, population * user_share * visits_each AS visits
FROM emergency_demand

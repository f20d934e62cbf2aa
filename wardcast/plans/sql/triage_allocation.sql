-- Projected emergency visits per planning year split by the peak year's triage shares.
-- uses: emergency
WITH t AS (SELECT year, sum(population * user_share * visits_each) AS total_visits FROM emergency_demand GROUP BY year)
SELECT CAST(t.year AS INTEGER) AS year, s.category, t.total_visits, t.total_visits * s.share AS visits
FROM t CROSS JOIN peak_shares s

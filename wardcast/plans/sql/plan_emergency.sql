-- Projected emergency visits by child cohort, triage category and planning year.
-- uses: emergency
SELECT d.cohort, s.category, CAST(d.year AS INTEGER) AS year, d.population * d.user_share * d.visits_each * s.share AS visits
FROM emergency_demand d CROSS JOIN peak_shares s

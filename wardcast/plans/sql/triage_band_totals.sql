-- Yearly visits in the C1-C3 and C4-C5 bands and in total.
SELECT visit_year AS year,
       CAST(count(*) FILTER (WHERE trim(triage) IN ('C1', 'C2', 'C3')) AS BIGINT) AS c1_c3,
       CAST(count(*) FILTER (WHERE trim(triage) IN ('C4', 'C5')) AS BIGINT) AS c4_c5,
       CAST(count(*) AS BIGINT) AS total
FROM emergency_visits GROUP BY visit_year

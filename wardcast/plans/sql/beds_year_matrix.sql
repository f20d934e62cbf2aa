-- Projected beds with one row per tracer and one column per planning year.
-- uses: beds
SELECT tracer_code,
       round_even(max(beds) FILTER (WHERE year = 2025), 2) AS beds_2025,
       round_even(max(beds) FILTER (WHERE year = 2030), 2) AS beds_2030,
       round_even(max(beds) FILTER (WHERE year = 2040), 2) AS beds_2040
FROM bed_demand GROUP BY tracer_code

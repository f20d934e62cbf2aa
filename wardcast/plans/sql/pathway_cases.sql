-- Cases per tracer, care pathway and year.
-- uses: cases
SELECT tracer_code, pathway, year, cases FROM pathway_cases

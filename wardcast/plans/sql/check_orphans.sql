-- Portfolio diagnoses with no target-year cases under their pathway.
-- uses: outpatient
SELECT DISTINCT kind, specialty, patient_group, pathway, dx FROM portfolio_items i
WHERE NOT EXISTS (SELECT 1 FROM pathway_cases c WHERE c.year = 2040 AND c.pathway = i.pathway AND c.tracer_code = i.dx)

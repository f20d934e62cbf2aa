-- Each discharge diagnosis code mapped to the tracer its contained-code rules finally reach.
-- uses: beds
SELECT code, group_code, steps_taken, is_tracer FROM regroup_diagnoses

-- 2040 beds split by care level, each part and the total rounded on its own.
-- uses: beds
WITH t AS (SELECT sum(beds) AS total FROM bed_demand WHERE year = 2040),
levels AS (SELECT * FROM (VALUES ('UCI', 0.21), ('UTI', 0.42), ('medias', 0.37), ('total', 1.0)) v(care_level, f))
SELECT care_level, t.total * f AS beds, CAST(round_even(t.total * f, 0) AS BIGINT) AS rounded FROM levels, t

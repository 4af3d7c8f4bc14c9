-- Each distinct sex label with its ISO/IEC 5218 code and row count.
WITH g AS (SELECT * FROM (VALUES (0, 'Not known'), (1, 'Male'), (2, 'Female'), (9, 'Not applicable')) t(gender_id, sex))
SELECT w.gender, CAST(g.gender_id AS SMALLINT) AS gender_id, count(*) AS rows
FROM wage_returns w LEFT JOIN g ON upper(w.gender) = upper(g.sex)
GROUP BY 1, 2

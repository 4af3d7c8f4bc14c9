-- Directory values that cannot become 32-bit integers.
WITH d AS (SELECT DISTINCT * FROM ece_directory)
SELECT DISTINCT * FROM (
    SELECT ece_id, 'ece_id' AS column_name, ece_id AS value FROM d WHERE nullif(ece_id, '') IS NOT NULL AND NOT coalesce(regexp_full_match(ece_id, '[+-]?[0-9]+') AND length(ltrim(ltrim(ece_id, '+-'), '0')) <= 10 AND TRY_CAST(ece_id AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
    UNION
    SELECT ece_id, 'all_children' AS column_name, all_children AS value FROM d WHERE nullif(all_children, '') IS NOT NULL AND NOT coalesce(regexp_full_match(all_children, '[+-]?[0-9]+') AND length(ltrim(ltrim(all_children, '+-'), '0')) <= 10 AND TRY_CAST(all_children AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
    UNION
    SELECT ece_id, 'under_2s' AS column_name, under_2s AS value FROM d WHERE nullif(under_2s, '') IS NOT NULL AND NOT coalesce(regexp_full_match(under_2s, '[+-]?[0-9]+') AND length(ltrim(ltrim(under_2s, '+-'), '0')) <= 10 AND TRY_CAST(under_2s AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
    UNION
    SELECT ece_id, 'age_0' AS column_name, age_0 AS value FROM d WHERE nullif(age_0, '') IS NOT NULL AND NOT coalesce(regexp_full_match(age_0, '[+-]?[0-9]+') AND length(ltrim(ltrim(age_0, '+-'), '0')) <= 10 AND TRY_CAST(age_0 AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
    UNION
    SELECT ece_id, 'age_1' AS column_name, age_1 AS value FROM d WHERE nullif(age_1, '') IS NOT NULL AND NOT coalesce(regexp_full_match(age_1, '[+-]?[0-9]+') AND length(ltrim(ltrim(age_1, '+-'), '0')) <= 10 AND TRY_CAST(age_1 AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
    UNION
    SELECT ece_id, 'age_2' AS column_name, age_2 AS value FROM d WHERE nullif(age_2, '') IS NOT NULL AND NOT coalesce(regexp_full_match(age_2, '[+-]?[0-9]+') AND length(ltrim(ltrim(age_2, '+-'), '0')) <= 10 AND TRY_CAST(age_2 AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
    UNION
    SELECT ece_id, 'age_3' AS column_name, age_3 AS value FROM d WHERE nullif(age_3, '') IS NOT NULL AND NOT coalesce(regexp_full_match(age_3, '[+-]?[0-9]+') AND length(ltrim(ltrim(age_3, '+-'), '0')) <= 10 AND TRY_CAST(age_3 AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
    UNION
    SELECT ece_id, 'age_4' AS column_name, age_4 AS value FROM d WHERE nullif(age_4, '') IS NOT NULL AND NOT coalesce(regexp_full_match(age_4, '[+-]?[0-9]+') AND length(ltrim(ltrim(age_4, '+-'), '0')) <= 10 AND TRY_CAST(age_4 AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
    UNION
    SELECT ece_id, 'age_5' AS column_name, age_5 AS value FROM d WHERE nullif(age_5, '') IS NOT NULL AND NOT coalesce(regexp_full_match(age_5, '[+-]?[0-9]+') AND length(ltrim(ltrim(age_5, '+-'), '0')) <= 10 AND TRY_CAST(age_5 AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)
)

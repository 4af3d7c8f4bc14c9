-- Integer service ids on more than one directory row.
WITH d AS (SELECT CAST(ece_id AS INTEGER) AS id, * FROM ece_directory WHERE coalesce(regexp_full_match(ece_id, '[+-]?[0-9]+') AND length(ltrim(ltrim(ece_id, '+-'), '0')) <= 10 AND TRY_CAST(ece_id AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
SELECT id AS ece_id, count(*) AS rows, count(DISTINCT (ece_id, service_name, service_type, authority, add1_line1, add1_suburb, add1_city, management_telephone, management_fax, roll_date, total, european, maori, pacific, asian, other, all_children, under_2s, age_0, age_1, age_2, age_3, age_4, age_5, latitude, longitude)) AS distinct_rows
FROM d GROUP BY id HAVING count(*) > 1

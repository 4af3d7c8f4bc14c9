-- Raw keys that are NULL or carry more than one different row.
SELECT 'places' AS table_name, coalesce(CAST(k0 AS VARCHAR), '') AS key_text, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT id AS k0, id, city, city_ascii, latitude, longitude, country, iso2, iso3, admin_name, capital, population, count(*) AS n FROM places GROUP BY ALL)
GROUP BY k0 HAVING bool_or(k0 IS NULL) OR count(*) > 1
UNION ALL
SELECT 'birth_sheets' AS table_name, coalesce(CAST(k0 AS VARCHAR), '') || '|' || coalesce(CAST(k1 AS VARCHAR), '') AS key_text, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT source_file AS k0, line_no AS k1, source_file, country, received_at, line_no, line, count(*) AS n FROM birth_sheets GROUP BY ALL)
GROUP BY k0, k1 HAVING bool_or(k0 IS NULL OR k1 IS NULL) OR count(*) > 1
UNION ALL
SELECT 'wage_returns' AS table_name, coalesce(CAST(k0 AS VARCHAR), '') || '|' || coalesce(CAST(k1 AS VARCHAR), '') || '|' || coalesce(CAST(k2 AS VARCHAR), '') || '|' || coalesce(CAST(k3 AS VARCHAR), '') AS key_text, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT time_id AS k0, upper(region) AS k1, upper(gender) AS k2, upper(country) AS k3, time_id, region, gender, ordinary_time_weekly, overtime_weekly, country, count(*) AS n FROM wage_returns GROUP BY ALL)
GROUP BY k0, k1, k2, k3 HAVING bool_or(k0 IS NULL OR k1 IS NULL OR k2 IS NULL OR k3 IS NULL) OR count(*) > 1
UNION ALL
SELECT 'ece_directory' AS table_name, coalesce(CAST(k0 AS VARCHAR), '') AS key_text, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT ece_id AS k0, ece_id, service_name, service_type, authority, add1_line1, add1_suburb, add1_city, management_telephone, management_fax, roll_date, total, european, maori, pacific, asian, other, all_children, under_2s, age_0, age_1, age_2, age_3, age_4, age_5, latitude, longitude, count(*) AS n FROM ece_directory GROUP BY ALL)
GROUP BY k0 HAVING bool_or(k0 IS NULL) OR count(*) > 1

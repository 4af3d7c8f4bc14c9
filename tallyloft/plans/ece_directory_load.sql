-- The kindergartens table: cleaned, typed services with their place id.
WITH ids AS (SELECT id, count(*) AS n FROM places WHERE id IS NOT NULL GROUP BY id),
dim AS (
    SELECT p.* FROM places p JOIN ids USING (id)
    WHERE ids.n = 1 AND p.city_ascii IS NOT NULL AND p.country IS NOT NULL
      AND coalesce(length(p.iso2) <= 2, true) AND coalesce(length(p.iso3) <= 3, true)
      AND coalesce(length(p.city) <= 255, true) AND coalesce(length(p.city_ascii) <= 255, true)
      AND coalesce(length(p.country) <= 255, true) AND coalesce(length(p.admin_name) <= 255, true)
      AND coalesce(length(p.capital) <= 255, true) AND length(p.city_ascii || ', ' || p.country) <= 255
),
d AS (SELECT DISTINCT * FROM ece_directory),
c AS (
    SELECT ece_id AS raw_ece_id, add1_city AS raw_add1_city,
           nullif(ece_id, '') AS ece_id,
           nullif(service_name, '') AS service_name,
           nullif(service_type, '') AS service_type,
           nullif(authority, '') AS authority,
           nullif(add1_line1, '') AS add1_line1,
           nullif(add1_suburb, '') AS add1_suburb,
           nullif(add1_city, '') AS add1_city,
           nullif(management_telephone, '') AS management_telephone,
           nullif(management_fax, '') AS management_fax,
           nullif(roll_date, '') AS roll_date,
           nullif(total, '') AS total,
           nullif(european, '') AS european,
           nullif(maori, '') AS maori,
           nullif(pacific, '') AS pacific,
           nullif(asian, '') AS asian,
           nullif(other, '') AS other,
           nullif(all_children, '') AS all_children,
           nullif(under_2s, '') AS under_2s,
           nullif(age_0, '') AS age_0,
           nullif(age_1, '') AS age_1,
           nullif(age_2, '') AS age_2,
           nullif(age_3, '') AS age_3,
           nullif(age_4, '') AS age_4,
           nullif(age_5, '') AS age_5,
           nullif(latitude, '') AS latitude,
           nullif(longitude, '') AS longitude,
           ((nullif(ece_id, '') IS NOT NULL AND NOT coalesce(regexp_full_match(ece_id, '[+-]?[0-9]+') AND length(ltrim(ltrim(ece_id, '+-'), '0')) <= 10 AND TRY_CAST(ece_id AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) OR (nullif(all_children, '') IS NOT NULL AND NOT coalesce(regexp_full_match(all_children, '[+-]?[0-9]+') AND length(ltrim(ltrim(all_children, '+-'), '0')) <= 10 AND TRY_CAST(all_children AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) OR (nullif(under_2s, '') IS NOT NULL AND NOT coalesce(regexp_full_match(under_2s, '[+-]?[0-9]+') AND length(ltrim(ltrim(under_2s, '+-'), '0')) <= 10 AND TRY_CAST(under_2s AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) OR (nullif(age_0, '') IS NOT NULL AND NOT coalesce(regexp_full_match(age_0, '[+-]?[0-9]+') AND length(ltrim(ltrim(age_0, '+-'), '0')) <= 10 AND TRY_CAST(age_0 AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) OR (nullif(age_1, '') IS NOT NULL AND NOT coalesce(regexp_full_match(age_1, '[+-]?[0-9]+') AND length(ltrim(ltrim(age_1, '+-'), '0')) <= 10 AND TRY_CAST(age_1 AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) OR (nullif(age_2, '') IS NOT NULL AND NOT coalesce(regexp_full_match(age_2, '[+-]?[0-9]+') AND length(ltrim(ltrim(age_2, '+-'), '0')) <= 10 AND TRY_CAST(age_2 AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) OR (nullif(age_3, '') IS NOT NULL AND NOT coalesce(regexp_full_match(age_3, '[+-]?[0-9]+') AND length(ltrim(ltrim(age_3, '+-'), '0')) <= 10 AND TRY_CAST(age_3 AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) OR (nullif(age_4, '') IS NOT NULL AND NOT coalesce(regexp_full_match(age_4, '[+-]?[0-9]+') AND length(ltrim(ltrim(age_4, '+-'), '0')) <= 10 AND TRY_CAST(age_4 AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)) OR (nullif(age_5, '') IS NOT NULL AND NOT coalesce(regexp_full_match(age_5, '[+-]?[0-9]+') AND length(ltrim(ltrim(age_5, '+-'), '0')) <= 10 AND TRY_CAST(age_5 AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))) AS bad_int,
           CASE WHEN coalesce(regexp_full_match(ece_id, '[+-]?[0-9]+') AND length(ltrim(ltrim(ece_id, '+-'), '0')) <= 10 AND TRY_CAST(ece_id AS BIGINT) BETWEEN -2147483648 AND 2147483647, false) THEN CAST(ece_id AS INTEGER) END AS int_id
    FROM d
),
cidx AS (SELECT upper(city_ascii) AS city_name, min(id) AS city_id FROM dim GROUP BY 1),
clash AS (SELECT int_id, count(*) AS n FROM c WHERE int_id IS NOT NULL GROUP BY 1),
k AS (
    SELECT c.*, cidx.city_id, clash.n AS id_rows,
           CASE WHEN c.bad_int THEN 'bad_integer'
                WHEN c.add1_city IS NOT NULL AND cidx.city_id IS NULL THEN 'unmatched_city'
                WHEN clash.n > 1 THEN 'clashing_id' END AS reason
    FROM c LEFT JOIN cidx ON cidx.city_name = upper(c.add1_city)
    LEFT JOIN clash ON clash.int_id = c.int_id
)
SELECT CAST(ece_id AS INTEGER) AS ece_id,
       service_name,
       service_type,
       authority,
       add1_line1,
       add1_suburb,
       city_id,
       replace(replace(management_telephone, '-', ''), ' ', '') AS management_telephone,
       replace(replace(management_fax, '-', ''), ' ', '') AS management_fax,
       CAST(all_children AS INTEGER) AS all_children,
       CAST(under_2s AS INTEGER) AS under_2s,
       CAST(age_0 AS INTEGER) AS age_0,
       CAST(age_1 AS INTEGER) AS age_1,
       CAST(age_2 AS INTEGER) AS age_2,
       CAST(age_3 AS INTEGER) AS age_3,
       CAST(age_4 AS INTEGER) AS age_4,
       CAST(age_5 AS INTEGER) AS age_5,
       latitude,
       longitude
FROM k WHERE reason IS NULL

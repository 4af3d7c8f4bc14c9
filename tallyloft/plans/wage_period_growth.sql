-- Quarter-on-quarter change of mean weekly pay over each city's history.
WITH ids AS (SELECT id, count(*) AS n FROM places WHERE id IS NOT NULL GROUP BY id),
dim AS (
    SELECT p.* FROM places p JOIN ids USING (id)
    WHERE ids.n = 1 AND p.city_ascii IS NOT NULL AND p.country IS NOT NULL
      AND coalesce(length(p.iso2) <= 2, true) AND coalesce(length(p.iso3) <= 3, true)
      AND coalesce(length(p.city) <= 255, true) AND coalesce(length(p.city_ascii) <= 255, true)
      AND coalesce(length(p.country) <= 255, true) AND coalesce(length(p.admin_name) <= 255, true)
      AND coalesce(length(p.capital) <= 255, true) AND length(p.city_ascii || ', ' || p.country) <= 255
),
d AS (SELECT DISTINCT * FROM wage_returns),
g AS (SELECT * FROM (VALUES (0, 'Not known'), (1, 'Male'), (2, 'Female'), (9, 'Not applicable')) t(gender_id, sex)),
widx AS (SELECT city_ascii, upper(country) AS cu, min(id) AS city_id FROM dim GROUP BY 1, 2),
wk AS (
    SELECT d.*, CAST(g.gender_id AS SMALLINT) AS gender_id, widx.city_id
    FROM d LEFT JOIN g ON upper(d.gender) = upper(g.sex)
    LEFT JOIN widx ON widx.city_ascii = d.region AND widx.cu = upper(d.country)
),
wpairs AS (
    SELECT time_id, city_id, gender_id, count(*) AS pairs FROM (
        SELECT DISTINCT time_id, city_id, gender_id, ordinary_time_weekly, overtime_weekly
        FROM wk WHERE gender_id IS NOT NULL AND city_id IS NOT NULL) GROUP BY 1, 2, 3
),
wc AS (
    SELECT wk.*, CASE WHEN wk.gender_id IS NULL THEN 'unknown_gender'
                      WHEN wk.city_id IS NULL THEN 'unmatched_region'
                      WHEN wpairs.pairs > 1 THEN 'conflicting_values' END AS reason
    FROM wk LEFT JOIN wpairs USING (time_id, city_id, gender_id)
),
earnings AS (
    SELECT DISTINCT time_id, city_id, gender_id, ordinary_time_weekly, overtime_weekly FROM wc WHERE reason IS NULL
),
pq AS (
    SELECT e.time_id, dim.city_ascii, dim.country,
           sum(e.ordinary_time_weekly + e.overtime_weekly) AS total,
           count(e.ordinary_time_weekly + e.overtime_weekly) AS n, count(*) AS rows
    FROM earnings e JOIN dim ON dim.id = e.city_id GROUP BY 1, 2, 3
),
growth AS (
    SELECT *, CASE WHEN n > 0 THEN CAST(total * 100 AS HUGEINT) END AS cents,
           lag(CASE WHEN n > 0 THEN CAST(total * 100 AS HUGEINT) END) OVER w AS prev_cents,
           lag(n) OVER w AS prev_n
    FROM pq WINDOW w AS (PARTITION BY city_ascii, country ORDER BY time_id)
),
pct AS (
    SELECT time_id, city_ascii, country,
        CAST(sign(cents * prev_n) * sign(prev_cents * n)
             * ((20000 * abs(cents * prev_n) + abs(prev_cents * n)) // (2 * abs(prev_cents * n))) - 10000
             AS DECIMAL(38, 0)) * 0.01 AS percent_avg_salary
    FROM growth
)
SELECT time_id, city_ascii, country, percent_avg_salary FROM pct

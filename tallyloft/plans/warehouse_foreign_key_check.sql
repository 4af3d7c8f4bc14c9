-- Staged fact references with no parent row, before quarantine.
WITH d AS (SELECT DISTINCT * FROM birth_sheets),
hdr AS (SELECT source_file, string_split(line, ',') AS h FROM d WHERE line_no = 1),
hc AS (
    SELECT source_file, i, h[i] AS name,
           regexp_extract(h[i], '^(.*) \(to [0-9]+\)$', 1) AS to_base,
           regexp_extract(h[i], '^(.*) \(from [0-9]+\)$', 1) AS from_base
    FROM (SELECT source_file, h, unnest(generate_series(2, len(h))) AS i FROM hdr)
),
pairs AS (
    SELECT t.source_file, t.i AS to_i, min(f.i) AS from_i
    FROM hc t JOIN hc f ON f.source_file = t.source_file AND t.to_base <> '' AND f.from_base = t.to_base
    GROUP BY 1, 2
),
paired_from AS (
    SELECT DISTINCT f.source_file, f.i
    FROM hc f JOIN hc t ON t.source_file = f.source_file AND f.from_base <> '' AND t.to_base = f.from_base
),
areas AS (
    SELECT hc.source_file, hc.i, p.from_i,
           CASE WHEN p.from_i IS NOT NULL THEN hc.to_base ELSE hc.name END AS area
    FROM hc LEFT JOIN pairs p ON p.source_file = hc.source_file AND p.to_i = hc.i
    LEFT JOIN paired_from pf ON pf.source_file = hc.source_file AND pf.i = hc.i
    WHERE pf.i IS NULL
),
dat AS (SELECT source_file, country, received_at, string_split(line, ',') AS f FROM d WHERE line_no > 1),
s AS (
    SELECT dat.source_file, dat.country, dat.received_at, f[1] AS time_id, a.area, a.i AS position,
           coalesce(CASE WHEN f[a.i] = '' THEN NULL ELSE CAST(f[a.i] AS INTEGER) END,
                    CASE WHEN a.from_i IS NULL OR f[a.from_i] = '' THEN NULL ELSE CAST(f[a.from_i] AS INTEGER) END)
               AS births_count
    FROM dat JOIN areas a USING (source_file)
),
cal AS (SELECT CAST(y AS VARCHAR) || 'Q' || CAST(q AS VARCHAR) AS time_id FROM range(1995, 2025) t(y), range(1, 5) u(q)),
pc AS (SELECT DISTINCT country, city_ascii FROM places),
pu AS (SELECT DISTINCT city_ascii, upper(country) AS cu FROM places),
pn AS (SELECT DISTINCT upper(city_ascii) AS n FROM places),
w AS (SELECT DISTINCT * FROM wage_returns),
e AS (SELECT DISTINCT * FROM ece_directory),
refs AS (
    SELECT 'births' AS fact, 'time_id' AS column_name, s.time_id AS value FROM s
    WHERE s.time_id NOT IN (SELECT time_id FROM cal)
    UNION ALL
    SELECT 'births', 'city_id', s.country || '|' || s.area FROM s
    LEFT JOIN pc ON pc.country = s.country AND pc.city_ascii = s.area WHERE pc.city_ascii IS NULL
    UNION ALL
    SELECT 'earnings', 'time_id', w.time_id FROM w WHERE w.time_id NOT IN (SELECT time_id FROM cal)
    UNION ALL
    SELECT 'earnings', 'gender_id', w.gender FROM w
    WHERE upper(w.gender) NOT IN ('NOT KNOWN', 'MALE', 'FEMALE', 'NOT APPLICABLE')
    UNION ALL
    SELECT 'earnings', 'city_id', w.region || '|' || w.country FROM w
    LEFT JOIN pu ON pu.city_ascii = w.region AND pu.cu = upper(w.country) WHERE pu.city_ascii IS NULL
    UNION ALL
    SELECT 'kindergartens', 'city_id', e.add1_city FROM e
    LEFT JOIN pn ON pn.n = upper(e.add1_city) WHERE e.add1_city <> '' AND pn.n IS NULL
)
SELECT fact, column_name, value, count(*) AS rows FROM refs
WHERE value IS NOT NULL AND value <> '' GROUP BY 1, 2, 3

-- Every sheet unpivoted to one row per file, quarter and header column.
WITH d AS (SELECT DISTINCT * FROM birth_sheets),
hdr AS (SELECT source_file, string_split(line, ',') AS h FROM d WHERE line_no = 1),
dat AS (SELECT source_file, country, received_at, string_split(line, ',') AS f FROM d WHERE line_no > 1),
e AS (
    SELECT dat.source_file, country, received_at, f, h, unnest(generate_series(2, len(h))) AS i
    FROM dat JOIN hdr USING (source_file)
)
SELECT source_file, country, received_at, f[1] AS time_id, h[i] AS column_name,
       CASE WHEN f[i] = '' THEN NULL ELSE CAST(f[i] AS INTEGER) END AS births_count
FROM e

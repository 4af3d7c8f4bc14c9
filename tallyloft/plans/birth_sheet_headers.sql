-- Each sheet's header columns, in order, with the quarter column's spelling.
WITH h AS (
    SELECT DISTINCT source_file, string_split(line, ',') AS f FROM birth_sheets WHERE line_no = 1
), e AS (
    SELECT source_file, f, unnest(generate_series(2, len(f))) AS i FROM h
)
SELECT source_file, CAST(i - 1 AS INTEGER) AS position, f[i] AS column_name, f[1] AS quarter_column FROM e

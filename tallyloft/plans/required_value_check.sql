-- Missing values in the columns the warehouse requires.
SELECT 'places' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS missing, count(*) AS rows FROM places
UNION ALL SELECT 'places', 'city_ascii', count(*) FILTER (WHERE city_ascii IS NULL OR city_ascii = ''), count(*) FROM places
UNION ALL SELECT 'places', 'country', count(*) FILTER (WHERE country IS NULL OR country = ''), count(*) FROM places
UNION ALL SELECT 'wage_returns', 'time_id', count(*) FILTER (WHERE time_id IS NULL OR time_id = ''), count(*) FROM wage_returns
UNION ALL SELECT 'ece_directory', 'ece_id', count(*) FILTER (WHERE ece_id IS NULL OR ece_id = ''), count(*) FROM ece_directory
UNION ALL SELECT 'birth_sheets', 'time_id',
    count(*) FILTER (WHERE line IS NULL OR split_part(line, ',', 1) = ''), count(*)
    FROM birth_sheets WHERE line_no > 1

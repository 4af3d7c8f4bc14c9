-- Each upper-cased directory city with its candidate places and the lowest id.
WITH d AS (SELECT DISTINCT * FROM ece_directory),
n AS (SELECT upper(add1_city) AS city_name, count(*) AS services FROM d WHERE add1_city <> '' GROUP BY 1),
p AS (SELECT upper(city_ascii) AS city_name, min(id) AS city_id, count(*) AS matches FROM places GROUP BY 1)
SELECT n.city_name, p.city_id, coalesce(p.matches, 0) AS matches, n.services
FROM n LEFT JOIN p USING (city_name)

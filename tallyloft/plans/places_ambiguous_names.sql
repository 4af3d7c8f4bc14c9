-- Upper-cased place names shared by several places.
WITH per_country AS (
    SELECT upper(city_ascii) AS city_name, country, count(*) AS n, min(id) AS lowest_id
    FROM places GROUP BY 1, 2
)
SELECT city_name, CAST(sum(n) AS BIGINT) AS places, count(country) AS countries,
       count(*) FILTER (WHERE n > 1 AND country IS NOT NULL) AS repeated_in_country,
       min(lowest_id) AS lowest_id
FROM per_country GROUP BY city_name HAVING sum(n) > 1

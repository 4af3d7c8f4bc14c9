-- Each earnings region's place id, searched within the row's country.
WITH k AS (SELECT DISTINCT region, country FROM wage_returns),
p AS (SELECT city_ascii, upper(country) AS cu, min(id) AS city_id, count(*) AS matches FROM places GROUP BY 1, 2)
SELECT k.region, k.country, p.city_id, coalesce(p.matches, 0) AS matches
FROM k LEFT JOIN p ON p.city_ascii = k.region AND p.cu = upper(k.country)

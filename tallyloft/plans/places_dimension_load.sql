-- The city dimension: valid places rows with their 'city_ascii, country' label.
WITH ids AS (
    SELECT id, count(*) AS n FROM places WHERE id IS NOT NULL GROUP BY id
)
SELECT p.id, p.city, p.city_ascii, p.city_ascii || ', ' || p.country AS city_country,
       p.latitude, p.longitude, p.country, p.iso2, p.iso3, p.admin_name, p.capital
FROM places p JOIN ids USING (id)
WHERE ids.n = 1
  AND p.city_ascii IS NOT NULL AND p.country IS NOT NULL
  AND coalesce(length(p.iso2) <= 2, true) AND coalesce(length(p.iso3) <= 3, true)
  AND coalesce(length(p.city) <= 255, true) AND coalesce(length(p.city_ascii) <= 255, true)
  AND coalesce(length(p.country) <= 255, true) AND coalesce(length(p.admin_name) <= 255, true)
  AND coalesce(length(p.capital) <= 255, true)
  AND length(p.city_ascii || ', ' || p.country) <= 255

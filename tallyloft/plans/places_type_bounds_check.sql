-- Place text values longer than the declared lengths.
WITH v AS (
    SELECT id, 'city' AS column_name, length(city) AS len, 255 AS lim FROM places
    UNION ALL SELECT id, 'city_ascii', length(city_ascii), 255 FROM places
    UNION ALL SELECT id, 'country', length(country), 255 FROM places
    UNION ALL SELECT id, 'iso2', length(iso2), 2 FROM places
    UNION ALL SELECT id, 'iso3', length(iso3), 3 FROM places
    UNION ALL SELECT id, 'admin_name', length(admin_name), 255 FROM places
    UNION ALL SELECT id, 'capital', length(capital), 255 FROM places
    UNION ALL SELECT id, 'city_country', length(city_ascii || ', ' || country), 255 FROM places
)
SELECT id, column_name, CAST(len AS INTEGER) AS length FROM v WHERE len > lim

-- Every empty-string cell of the services directory as NULL.
SELECT nullif(ece_id, '') AS ece_id,
           nullif(service_name, '') AS service_name,
           nullif(service_type, '') AS service_type,
           nullif(authority, '') AS authority,
           nullif(add1_line1, '') AS add1_line1,
           nullif(add1_suburb, '') AS add1_suburb,
           nullif(add1_city, '') AS add1_city,
           nullif(management_telephone, '') AS management_telephone,
           nullif(management_fax, '') AS management_fax,
           nullif(roll_date, '') AS roll_date,
           nullif(total, '') AS total,
           nullif(european, '') AS european,
           nullif(maori, '') AS maori,
           nullif(pacific, '') AS pacific,
           nullif(asian, '') AS asian,
           nullif(other, '') AS other,
           nullif(all_children, '') AS all_children,
           nullif(under_2s, '') AS under_2s,
           nullif(age_0, '') AS age_0,
           nullif(age_1, '') AS age_1,
           nullif(age_2, '') AS age_2,
           nullif(age_3, '') AS age_3,
           nullif(age_4, '') AS age_4,
           nullif(age_5, '') AS age_5,
           nullif(latitude, '') AS latitude,
           nullif(longitude, '') AS longitude
FROM ece_directory

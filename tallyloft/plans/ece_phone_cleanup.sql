-- Telephone and fax numbers without hyphens and spaces.
SELECT ece_id,
       replace(replace(nullif(management_telephone, ''), '-', ''), ' ', '') AS management_telephone,
       replace(replace(nullif(management_fax, ''), '-', ''), ' ', '') AS management_fax
FROM ece_directory

SELECT
    * REPLACE (lower(specialty) AS specialty, lower(primary_location) AS primary_location),
    is_active IS FALSE AS is_inactive_with_history
FROM raw_doctors

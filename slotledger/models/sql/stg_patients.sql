SELECT
    patient_id, birth_year,
    upper(sex) AS sex,
    lower(insurance_plan) AS insurance_plan,
    lower(home_location) AS home_location,
    registered_at,
    coalesce(
        (
            SELECT arg_min(band, first_age_beyond)
            FROM (VALUES ('under_18', 18), ('18_34', 35), ('35_49', 50), ('50_64', 65))
                AS bands (band, first_age_beyond)
            WHERE 2024 - birth_year::BIGINT < first_age_beyond
        ),
        '65_plus'
    ) AS age_band
FROM raw_patients

WITH versions AS (
    SELECT DISTINCT
        appointment_id, lower(trim(status, ' ')) AS raw_status, is_deleted IS TRUE AS is_deleted,
        changed_at, update_id
    FROM appointment_updates
    UNION ALL
    SELECT appointment_id, lower(trim(status, ' ')), FALSE, NULL, NULL FROM raw_appointments
),
starts AS (
    SELECT *
    FROM versions
    WINDOW slot AS (PARTITION BY appointment_id ORDER BY changed_at NULLS FIRST, update_id)
    QUALIFY lag(is_deleted) OVER slot IS DISTINCT FROM is_deleted
        OR lag(raw_status) OVER slot IS DISTINCT FROM raw_status
)
SELECT
    appointment_id,
    (row_number() OVER slot)::INTEGER AS version,
    raw_status,
    is_deleted,
    changed_at AS valid_from,
    lead(changed_at) OVER slot AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW slot AS (PARTITION BY appointment_id ORDER BY changed_at NULLS FIRST, update_id)

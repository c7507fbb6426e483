-- uses: judged_export_lines
SELECT
    line_id,
    file_name,
    CASE
        WHEN verdict <> 'accepted' THEN verdict
        WHEN line_id < max(line_id) OVER (PARTITION BY slot[1]::BIGINT) THEN 'superseded'
        ELSE 'loaded'
    END AS verdict,
    slot[1]::BIGINT AS appointment_id,
    slot[2]::BIGINT AS patient_id,
    slot[3]::BIGINT AS doctor_id,
    slot[4] AS location,
    slot[5] AS appointment_type,
    slot[6]::TIMESTAMP AS scheduled_for,
    slot[7]::TIMESTAMP AS booked_at,
    slot[8]::TIMESTAMP AS checked_in_at,
    slot[9]::TIMESTAMP AS checkout_at,
    slot[10] AS status,
    slot[11] AS cancel_reason,
    slot[12]::BIGINT AS rescheduled_to_id,
    slot[13]::BIGINT AS rescheduled_from_id
FROM (SELECT *, if(verdict = 'accepted', fields, NULL) AS slot FROM judged_export_lines)
WHERE verdict <> 'skipped'

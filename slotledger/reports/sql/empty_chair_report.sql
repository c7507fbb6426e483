-- uses: resolved_slots, stg_doctors
WITH rota AS (
    SELECT *
    FROM provider_sessions
    WHERE starts_at < '2025-01-01' AND doctor_id IS NOT NULL AND ends_at > starts_at AND chairs >= 0
),
seated AS (
    SELECT appointment_id, raw_status, is_true_no_show, min(session_id) AS session_id
    FROM resolved_slots
    JOIN rota USING (doctor_id)
    WHERE starts_at <= scheduled_for AND scheduled_for < ends_at
    GROUP BY ALL
),
used AS (
    SELECT
        rota.*,
        count(*) FILTER (raw_status = 'attended') AS attended,
        count(*) FILTER (is_true_no_show) AS misses
    FROM rota
    LEFT JOIN seated USING (session_id)
    GROUP BY ALL
)
SELECT
    lower(trim(location, ' ')) AS clinic,
    specialty,
    date_trunc('month', starts_at)::TIMESTAMP AS session_month,
    count(*) AS sessions,
    count(*) FILTER (attended = 0) AS idle_sessions,
    sum(chairs)::BIGINT AS chairs,
    sum(filled)::BIGINT AS filled_chairs,
    sum(missed)::BIGINT AS missed_chairs,
    sum(chairs - filled - missed)::BIGINT AS other_empty_chairs,
    sum(attended - filled)::BIGINT AS overflow_visits,
    sum(filled) / nullif(sum(chairs), 0) AS fill_rate
FROM (
    SELECT *, least(attended, chairs) AS filled, least(misses, chairs - filled) AS missed FROM used
)
LEFT JOIN stg_doctors USING (doctor_id)
GROUP BY ALL

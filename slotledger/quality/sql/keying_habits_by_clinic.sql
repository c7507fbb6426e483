-- uses: resolved_slots
WITH habits AS (
    SELECT
        clinic,
        date_trunc('quarter', scheduled_for)::DATE AS quarter_start,
        count(*) AS moved,
        count(*) FILTER (raw_status = 'rescheduled') AS keyed_rescheduled,
        count(*) FILTER (raw_status = 'no_show') AS keyed_no_show,
        count(*) FILTER (raw_status = 'missed') AS keyed_missed,
        count(*) FILTER (raw_status = 'no-show') AS keyed_hyphenated,
        moved - keyed_rescheduled - keyed_no_show - keyed_missed - keyed_hyphenated AS keyed_other,
        (keyed_no_show + keyed_missed + keyed_hyphenated) / moved AS misflag_rate
    FROM resolved_slots
    WHERE rescheduled_to_id IS NOT NULL AND scheduled_for IS NOT NULL
    GROUP BY clinic, quarter_start
)
SELECT
    *,
    (
        SELECT misflag_rate
        FROM habits
        WHERE clinic IS NOT DISTINCT FROM this.clinic
            AND quarter_start + INTERVAL 3 MONTH = this.quarter_start
    ) AS previous_rate,
    (
        SELECT 1 + count(*)
        FROM habits
        WHERE quarter_start = this.quarter_start AND misflag_rate > this.misflag_rate
    )::INTEGER AS misflag_rank
FROM habits AS this

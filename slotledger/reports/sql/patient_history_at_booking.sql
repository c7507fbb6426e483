-- uses: resolved_slots
WITH record AS (
    SELECT DISTINCT
        patient_id, scheduled_for,
        count(*) OVER so_far AS visits,
        count(*) FILTER (is_true_no_show) OVER so_far AS misses,
        max(scheduled_for) FILTER (is_true_no_show) OVER so_far AS last_miss_at
    FROM resolved_slots
    WHERE is_intended_visit AND scheduled_for IS NOT NULL
    WINDOW so_far AS (PARTITION BY patient_id ORDER BY scheduled_for)
)
SELECT
    appointment_id,
    cutoff,
    ifnull(known.visits, 0) AS prior_intended,
    ifnull(known.misses, 0) AS prior_misses,
    prior_misses - ifnull(aged.misses, 0) AS misses_365d,
    known.last_miss_at,
    CASE
        WHEN prior_misses = 0 THEN 'no_history'
        WHEN 100 * prior_misses < 15 * prior_intended THEN 'low_risk'
        WHEN 100 * prior_misses < 30 * prior_intended THEN 'medium_risk'
        ELSE 'high_risk'
    END AS risk_at_booking
FROM (SELECT *, least(booked_at, scheduled_for) AS cutoff FROM raw_appointments) AS slot
ASOF LEFT JOIN record AS known
    ON known.patient_id = slot.patient_id AND known.scheduled_for < cutoff
ASOF LEFT JOIN record AS aged
    ON aged.patient_id = slot.patient_id AND aged.scheduled_for < cutoff - INTERVAL 365 DAY

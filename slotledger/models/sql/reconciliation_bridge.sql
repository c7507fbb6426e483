-- uses: resolved_slots
SELECT
    count(*) AS total_slots,
    count(*) FILTER (is_intended_visit) AS intended_visits,
    count(*) FILTER (final_status = 'attended') AS attended_count,
    count(*) FILTER (final_status = 'no_show') AS raw_no_show_count,
    count(*) FILTER (is_true_no_show) AS true_no_show_count,
    count(*) FILTER (final_status = 'rescheduled') AS rescheduled_count,
    count(*) FILTER (final_status = 'cancelled_patient') AS cancelled_patient_count,
    count(*) FILTER (final_status = 'cancelled_clinic') AS cancelled_clinic_count,
    count(*) FILTER (final_status = 'cancelled_unknown') AS cancelled_unknown_count,
    count(*) FILTER (final_status = 'flagged_dq') AS flagged_dq_count,
    count(rescheduled_to_id) FILTER (final_status = 'no_show') AS misflagged_reschedule_count,
    count(cancel_reason) FILTER (final_status = 'no_show') AS misflagged_cancel_count,
    (20000 * raw_no_show_count + total_slots) // nullif(2 * total_slots, 0) / 100
        AS ops_dashboard_rate_pct,
    (20000 * true_no_show_count + intended_visits) // nullif(2 * intended_visits, 0) / 100
        AS true_no_show_rate_pct,
    round(ops_dashboard_rate_pct - true_no_show_rate_pct, 2) AS gap_pct,
    (20000 * misflagged_reschedule_count + total_slots) // nullif(2 * total_slots, 0) / 100
        AS gap_misflagged_reschedules_pct,
    (20000 * misflagged_cancel_count + total_slots) // nullif(2 * total_slots, 0) / 100
        AS gap_misflagged_cancels_pct,
    (20000 * flagged_dq_count + total_slots) // nullif(2 * total_slots, 0) / 100
        AS gap_flagged_dq_pct,
    (20000 * (true_no_show_count + flagged_dq_count) + intended_visits + flagged_dq_count)
        // nullif(2 * (intended_visits + flagged_dq_count), 0) / 100 AS worst_case_rate_pct,
    'no_show = missed with no reschedule · denominator = intended visits' AS policy_applied
FROM resolved_slots

-- uses: resolved_slots
SELECT
    clinic, defect, slots,
    slots / booked AS share,
    sum(slots) OVER everywhere / sum(booked) OVER everywhere AS all_clinics_share
FROM (
    UNPIVOT (
        SELECT
            clinic,
            count(*) AS booked,
            count(*) FILTER (final_status = 'no_show' AND rescheduled_to_id IS NOT NULL)
                AS move_keyed_as_no_show,
            count(*) FILTER (is_true_no_show AND cancel_reason IS NOT NULL)
                AS cancellation_keyed_as_no_show,
            count(*) FILTER (final_status = 'cancelled_unknown') AS cancellation_without_reason,
            count(*) FILTER (chain_role = 'status_only_mismatch') AS move_without_link,
            count(*) FILTER (chain_role = 'reschedule_origin' AND NOT is_chain_validated)
                AS link_not_returned,
            count(*) FILTER (final_status = 'flagged_dq' AND chain_role IS NULL) AS unknown_wording
        FROM resolved_slots
        WHERE raw_status IS DISTINCT FROM 'scheduled'
        GROUP BY clinic
    ) ON COLUMNS(* EXCLUDE (clinic, booked)) INTO NAME defect VALUE slots
)
WINDOW everywhere AS (PARTITION BY defect)

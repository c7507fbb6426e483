-- uses: dim_confirmed_dq
SELECT
    appointment_id, confirmed_status, confirmed_by, confirmed_at, billing_hint, billing_signal_used
FROM dim_confirmed_dq

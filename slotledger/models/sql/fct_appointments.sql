-- uses: appointment_facts
SELECT
    * EXCLUDE (
        has_rescheduled_status, has_rescheduled_to_link, chain_role, has_cross_month_posting
    ),
    md5(appointment_id::VARCHAR) AS appointment_sk
FROM appointment_facts

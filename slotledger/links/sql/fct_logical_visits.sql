-- Walks back from each visit's last slot to gather its members.
-- uses: logical_visits, fct_appointments
WITH RECURSIVE members (visit_id, appointment_id) AS (
    SELECT appointment_id, appointment_id FROM logical_visits
    UNION
    SELECT visit_id, earlier.appointment_id
    FROM members
    JOIN fct_appointments AS earlier
        ON earlier.rescheduled_to_id = members.appointment_id AND final_status = 'rescheduled'
),
billed AS (
    SELECT
        visit_id,
        bool_or(has_office_visit_charge) AS has_office_visit_charge,
        bool_or(has_no_show_fee) AS has_no_show_fee,
        bool_or(has_late_cancel_fee) AS has_late_cancel_fee,
        sum(total_billed)::DECIMAL(22, 2) AS total_billed,
        sum(billing_line_count)::BIGINT AS billing_line_count
    FROM members
    JOIN fct_appointments USING (appointment_id)
    GROUP BY visit_id
)
SELECT
    visit.*,
    is_intended_visit, last_slot.doctor_id, last_slot.location, last_slot.appointment_type,
    appointment_month, provider_name, specialty, age_band, insurance_plan,
    first_slot.booked_at AS first_booked_at,
    billed.* EXCLUDE (visit_id)
FROM logical_visits AS visit
JOIN billed ON visit_id = visit.appointment_id
JOIN fct_appointments AS last_slot ON last_slot.appointment_id = visit.appointment_id
JOIN raw_appointments AS first_slot ON first_slot.appointment_id = original_appointment_id

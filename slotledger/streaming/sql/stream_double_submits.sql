-- uses: slots_with_original
SELECT
    appointment_id,
    original_id AS original_appointment_id,
    (epoch_us(booked_at) - epoch_us(original_booked_at)) // 1000000 AS seconds_after
FROM slots_with_original
WHERE appointment_id <> original_id

SELECT DISTINCT correction_id, id, quarantine_timestamp, corrected_at,
       (epoch_us(corrected_at) - epoch_us(quarantine_timestamp)) // 1000000 AS wait_seconds
FROM fare_corrections JOIN fare_quarantine USING (id)
WHERE corrected_at BETWEEN quarantine_timestamp AND quarantine_timestamp + INTERVAL 336 HOUR

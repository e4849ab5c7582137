-- Distinct deliveries received more than seven days after their reading time.
SELECT DISTINCT replace(city, '_', ' ') AS city, CAST(datetime AS TIMESTAMP) AS ts_utc, received_at,
       epoch_us(received_at - timezone('UTC', CAST(datetime AS TIMESTAMP))) / 3.6e9 AS lag_hours
FROM observations
WHERE received_at > timezone('UTC', CAST(datetime AS TIMESTAMP)) + INTERVAL 7 DAY

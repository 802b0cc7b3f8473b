-- The wide rows within each request's span.
SELECT request_id, wide.*
FROM lookup_requests
JOIN aligned_channels AS wide USING (run_uuid)
WHERE (from_time IS NULL OR ts * 1000 >= epoch_us(from_time))
  AND (to_time IS NULL OR ts * 1000 <= epoch_us(to_time))

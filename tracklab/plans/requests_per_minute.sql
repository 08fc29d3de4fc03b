-- Distinct requests per endpoint per minute of arrival.
SELECT time_bucket(INTERVAL 1 MINUTE, received_at) AS window_start, endpoint,
  count(DISTINCT request_id) AS n_requests
FROM api_requests GROUP BY 1, 2

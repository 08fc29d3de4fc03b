-- One row per request id.
SELECT DISTINCT request_id, endpoint, received_at, body FROM api_requests

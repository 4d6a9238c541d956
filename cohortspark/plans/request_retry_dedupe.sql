-- One record per request id: arrivals, first/last arrival, conflicting content.
SELECT request_id, count(*) AS n_arrivals, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT (sent_at, path, body)) > 1 AS conflicting
FROM request_log GROUP BY request_id

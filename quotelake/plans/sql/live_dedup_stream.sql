-- Every response once, under the lowest payload_id it was delivered with.
SELECT min(payload_id) AS payload_id, fetched_at, http_status, body
FROM snapshot_payloads
GROUP BY fetched_at, http_status, body

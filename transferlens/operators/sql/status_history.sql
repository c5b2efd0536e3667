-- Valid updates per transfer in order, with the status each replaced.
WITH v AS (
  SELECT s.* FROM status_updates s JOIN transfers t ON t.id = s.txn_id
  WHERE upper(s.status_value) IN ('PENDING','FUNDED','PROCESSING','COMPLETED','CANCELLED','FAILED','SUSPICIOUS')
)
SELECT update_id, txn_id,
  CAST(row_number() OVER w AS INTEGER) AS step, lag(upper(status_value)) OVER w AS old_status,
  upper(status_value) AS new_status, actor, "at",
  CASE WHEN lag(upper(status_value)) OVER w IS NULL THEN NULL ELSE lag(upper(status_value)) OVER w <> upper(status_value) END AS changed
FROM v WINDOW w AS (PARTITION BY txn_id ORDER BY "at", seq, update_id)

-- late_deliveries
WITH
-- include: _history_base
SELECT a.delivery_id, a.county, a.path, a.snapshot_time, a.modification_time, count(*)::BIGINT AS n_newer FROM tl a JOIN tl b ON a.county = b.county AND b.snapshot_time > a.snapshot_time AND b.modification_time < a.modification_time GROUP BY ALL

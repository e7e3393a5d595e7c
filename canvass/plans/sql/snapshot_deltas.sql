-- snapshot_deltas
WITH
-- include: _history_base
SELECT * FROM deltas

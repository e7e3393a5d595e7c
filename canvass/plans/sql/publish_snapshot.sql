-- publish_snapshot
WITH
-- include: _history_base
SELECT c.county, c.current_delivery_id, c.versions, p.run_stamp FROM cur c JOIN published p ON p.delivery_id = c.current_delivery_id

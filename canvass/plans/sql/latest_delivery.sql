-- latest_delivery
WITH
-- include: _history_base
SELECT county, arg_max(delivery_id, (modification_time, path)) AS delivery_id, arg_max(path, (modification_time, path)) AS path, max(modification_time) AS modification_time FROM listed GROUP BY county

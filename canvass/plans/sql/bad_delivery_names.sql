-- bad_delivery_names
WITH
-- include: _history_base
SELECT delivery_id, county, path, file_name, modification_time AS fallback_time FROM tl WHERE archive_time IS NULL

-- delivery_time_labels
WITH
-- include: _history_base
SELECT delivery_id, county, file_name, archive_time, updated_label, run_stamp, snapshot_time FROM tl

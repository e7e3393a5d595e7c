-- marker_styles
WITH
-- include: _site_base
SELECT delivery_id, address, sqrt(votes::DOUBLE) AS marker_size, CASE vote_center_type WHEN 'Eleven-Day' THEN 'early' WHEN 'Five-Day' THEN 'late' END AS symbol FROM site_labelled

-- site_labels
WITH
-- include: _site_base
SELECT delivery_id, address, vote_center_type, name_title, size_title FROM site_labelled

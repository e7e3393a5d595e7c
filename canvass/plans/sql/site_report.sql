-- site_report
WITH
-- include: _site_base
SELECT delivery_id, address, location_id, name_title AS name, votes, vote_center_type, size_title AS size, bmd_allocated, epollbook_allocated, allocation_complete FROM site_labelled

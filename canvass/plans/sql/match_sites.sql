-- match_sites
WITH
-- include: _site_base
SELECT delivery_id, location_id, name, address, votes FROM details

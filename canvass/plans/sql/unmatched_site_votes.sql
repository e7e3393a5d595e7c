-- unmatched_site_votes
WITH
-- include: _site_base
SELECT delivery_id, name, reason, votes, raw_names FROM details WHERE location_id IS NULL

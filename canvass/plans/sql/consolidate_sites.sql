-- consolidate_sites
WITH
-- include: _site_base
SELECT delivery_id, address, location_id, name, hours, size, votes, bmd_allocated, epollbook_allocated, allocation_complete, n_sites FROM cons

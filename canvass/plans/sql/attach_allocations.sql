-- attach_allocations
WITH
-- include: _site_base
SELECT delivery_id, location_id, name, address, votes, size, bmd_allocated, epollbook_allocated FROM equipped

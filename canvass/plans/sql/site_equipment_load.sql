-- site_equipment_load
WITH
-- include: _site_base
SELECT delivery_id, address, votes, votes / nullif(bmd_allocated, 0)::DOUBLE AS votes_per_bmd, votes / nullif(epollbook_allocated, 0)::DOUBLE AS votes_per_epollbook, allocation_complete FROM cons

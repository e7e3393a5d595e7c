-- precinct_regressions
WITH
-- include: _history_base
SELECT delivery_id, precinct, county, prev_delivery_id, delta_total FROM pdeltas WHERE delta_total < 0

-- incomplete_deliveries
WITH
-- include: _history_base
SELECT delivery_id, county, path, list_filter(['ballot_counts', 'center_ballots', 'voter_registrations'], lambda x: (x = 'ballot_counts' AND NOT hb) OR (x = 'center_ballots' AND NOT hc) OR (x = 'voter_registrations' AND NOT hr)) AS missing FROM pres WHERE NOT (hb AND hc AND hr)

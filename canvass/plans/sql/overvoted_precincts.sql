-- overvoted_precincts
WITH
-- include: _precinct_base
SELECT delivery_id, precinct, active_voters, total_votes, pctvote FROM scored WHERE active_voters > 0 AND pctvote > 100

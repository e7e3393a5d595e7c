-- unregistered_precincts
WITH
-- include: _precinct_base
SELECT delivery_id, precinct, total_votes FROM rec WHERE match_status = 'votes_only'

-- zero_registration_precincts
WITH
-- include: _precinct_base
SELECT delivery_id, precinct, total_votes FROM rec WHERE match_status IN ('matched', 'registration_only') AND active_voters = 0

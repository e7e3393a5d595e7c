-- precinct_current_upsert
WITH
-- include: _history_base
SELECT county, precinct, delivery_id, match_status, active_voters, total_votes, pctvote FROM (SELECT s.county, r.precinct, r.delivery_id, r.match_status, r.active_voters, r.total_votes, round_even(r.total_votes / nullif(r.active_voters, 0) * 100 * 10, 0) / 10 AS pctvote, row_number() OVER (PARTITION BY s.county, r.precinct ORDER BY s.seq DESC) AS k FROM rec r JOIN snap s ON s.delivery_id = r.delivery_id) WHERE k = 1

-- county_reject_summary
WITH
-- include: _precinct_base
, rejects AS (
  SELECT delivery_id, precinct,
         CASE WHEN match_status = 'votes_only' THEN 'unregistered'
              WHEN active_voters = 0 THEN 'zero_registration' ELSE 'overvoted' END AS reason,
         active_voters, total_votes
  FROM scored WHERE NOT (pctvote <= 100) OR pctvote IS NULL
  UNION ALL
  SELECT delivery_id, precinct, 'unmapped', active_voters, total_votes FROM unmapped)
SELECT delivery_id, reason, count(*)::BIGINT AS n_precincts, sum(total_votes)::BIGINT AS total_votes,
       sum(active_voters)::BIGINT AS active_voters
FROM rejects GROUP BY delivery_id, reason

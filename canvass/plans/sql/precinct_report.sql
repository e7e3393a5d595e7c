-- precinct_report
WITH
-- include: _precinct_base
, both_members AS (
  SELECT delivery_id FROM ballot_counts INTERSECT SELECT delivery_id FROM voter_registrations
  EXCEPT SELECT delivery_id FROM bad)
SELECT delivery_id, county, 'precinct' AS level, precinct, shape_id, active_voters, total_votes, cvr, pctvote,
       pct_votes_cast, pct_mail, pct_drop_box, pct_poll, pct_vote_center_drop_off
FROM attached WHERE delivery_id IN (SELECT delivery_id FROM both_members)
UNION ALL
SELECT t.delivery_id, t.county, 'county', t.county, NULL::BIGINT, t.active_voters, t.total_votes, t.cvr, NULL::DOUBLE,
       s.pct_votes_cast, s.pct_mail, s.pct_drop_box, s.pct_poll, s.pct_vote_center_drop_off
FROM totals t JOIN shares s ON s.delivery_id = t.delivery_id
WHERE t.delivery_id IN (SELECT delivery_id FROM both_members)

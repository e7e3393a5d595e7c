-- precinct_method_trend
WITH
-- include: _history_base
, shared AS (
  SELECT r.delivery_id, r.precinct, s.county, s.seq, r.total_votes, p.prev_delivery_id,
         round_even(r.mail / nullif(r.total_votes, 0) * 100 * 10, 0) / 10 AS mail_share,
         round_even(r.drop_box / nullif(r.total_votes, 0) * 100 * 10, 0) / 10 AS drop_box_share,
         round_even(r.in_person / nullif(r.total_votes, 0) * 100 * 10, 0) / 10 AS in_person_share,
         round_even(r.vote_center_drop_off / nullif(r.total_votes, 0) * 100 * 10, 0) / 10 AS vote_center_drop_off_share
  FROM rec r JOIN snap s ON s.delivery_id = r.delivery_id
  JOIN pdeltas p ON p.delivery_id = r.delivery_id AND p.precinct = r.precinct)
SELECT a.delivery_id, a.precinct, a.county, a.seq, a.total_votes, a.mail_share, a.drop_box_share, a.in_person_share,
       a.vote_center_drop_off_share, round(a.mail_share - b.mail_share, 1) AS mail_shift,
       round(a.in_person_share - b.in_person_share, 1) AS in_person_shift
FROM shared a LEFT JOIN shared b ON b.delivery_id = a.prev_delivery_id AND b.precinct = a.precinct

-- county_method_trend
WITH
-- include: _history_base
SELECT s.delivery_id, s.county, s.seq, round_even(t.total_votes / nullif(t.active_voters, 0) * 100 * 10, 0) / 10 AS turnout, round_even(t.mail / nullif(t.total_votes, 0) * 100 * 10, 0) / 10 AS mail_share, round_even(t.drop_box / nullif(t.total_votes, 0) * 100 * 10, 0) / 10 AS drop_box_share, round_even(t.in_person / nullif(t.total_votes, 0) * 100 * 10, 0) / 10 AS in_person_share, round_even(t.vote_center_drop_off / nullif(t.total_votes, 0) * 100 * 10, 0) / 10 AS vote_center_drop_off_share FROM snap s LEFT JOIN totals t ON t.delivery_id = s.delivery_id

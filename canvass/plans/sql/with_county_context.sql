-- with_county_context
WITH
-- include: _precinct_base
SELECT a.delivery_id, a.shape_id, a.precinct, a.active_voters, a.total_votes, a.cvr, a.pctvote,
       t.active_voters AS county_active_voters, t.total_votes AS county_total_votes, t.cvr AS county_cvr,
       round_even(t.total_votes / nullif(t.active_voters, 0) * 100 * 10, 0) / 10 AS county_pctvote
FROM attached a LEFT JOIN totals t ON t.delivery_id = a.delivery_id
WHERE a.pctvote IS NOT NULL

-- statewide_totals
WITH
-- include: _history_base
SELECT 'county' AS level, c.county, 1::BIGINT AS n_counties, t.active_voters, t.total_votes, t.cvr, round_even(t.total_votes / nullif(t.active_voters, 0) * 100 * 10, 0) / 10 AS turnout FROM cur c LEFT JOIN totals t ON t.delivery_id = c.current_delivery_id UNION ALL SELECT 'all', NULL, count(*)::BIGINT, sum(t.active_voters)::BIGINT, sum(t.total_votes)::BIGINT, sum(t.cvr)::BIGINT, round_even(sum(t.total_votes) / nullif(sum(t.active_voters), 0) * 100 * 10, 0) / 10 FROM cur c LEFT JOIN totals t ON t.delivery_id = c.current_delivery_id

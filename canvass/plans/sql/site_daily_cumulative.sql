-- site_daily_cumulative
WITH daily AS (
-- include: site_daily_totals
)
SELECT a.delivery_id, a.name, a.vote_date, a.votes, sum(b.votes)::BIGINT AS cumulative_votes,
       sum(b.in_person)::BIGINT AS cumulative_in_person, sum(b.dropped_off)::BIGINT AS cumulative_dropped_off
FROM daily a JOIN daily b ON b.delivery_id = a.delivery_id AND b.name = a.name AND b.vote_date <= a.vote_date
GROUP BY a.delivery_id, a.name, a.vote_date, a.votes

-- site_daily_totals
WITH
-- include: _site_base
SELECT c.delivery_id, n.clean_name AS name, c.vote_date, coalesce(sum(c.votes), 0)::BIGINT AS votes,
       coalesce(sum(CASE WHEN c.return_method IS NULL THEN c.votes END), 0)::BIGINT AS in_person,
       coalesce(sum(CASE WHEN c.return_method = 'Vote Center Drop Off' THEN c.votes END), 0)::BIGINT AS dropped_off
FROM cb c JOIN names n ON n.raw_name = c.vote_location_name
WHERE c.vote_date IS NOT NULL
GROUP BY c.delivery_id, n.clean_name, c.vote_date

-- check_votes_conserved
WITH
-- include: _site_base
SELECT sd.delivery_id, coalesce(b.v, 0)::BIGINT AS votes_before, coalesce(a.v, 0)::BIGINT AS votes_after, coalesce(b.v, 0) = coalesce(a.v, 0) AS ok FROM sd LEFT JOIN (SELECT delivery_id, sum(votes) AS v FROM equipped WHERE address IS NOT NULL GROUP BY 1) b ON b.delivery_id = sd.delivery_id LEFT JOIN (SELECT delivery_id, sum(votes) AS v FROM cons GROUP BY 1) a ON a.delivery_id = sd.delivery_id

-- check_rows_conserved
WITH
-- include: _site_base
SELECT sd.delivery_id, coalesce(b.n, 0)::BIGINT AS rows_before, coalesce(b.k, 0)::BIGINT AS addresses, (coalesce(b.n, 0) - coalesce(b.k, 0))::BIGINT AS surplus, coalesce(a.n, 0)::BIGINT AS rows_after, coalesce(a.n, 0) = coalesce(b.k, 0) AS ok FROM sd LEFT JOIN (SELECT delivery_id, count(*) AS n, count(DISTINCT address) AS k FROM equipped WHERE address IS NOT NULL GROUP BY 1) b ON b.delivery_id = sd.delivery_id LEFT JOIN (SELECT delivery_id, count(*) AS n FROM cons GROUP BY 1) a ON a.delivery_id = sd.delivery_id

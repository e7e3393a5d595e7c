-- last_history_rows
WITH
-- include: _history_base
SELECT county, rank, seq, source, ref, active_voters, total_votes, cvr FROM (SELECT *, row_number() OVER (PARTITION BY county ORDER BY seq DESC)::BIGINT AS rank FROM hist) WHERE rank <= 2

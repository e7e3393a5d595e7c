-- append_history
WITH
-- include: _history_base
SELECT county, seq, source, ref, active_voters, total_votes, cvr, extract_ts_raw, extract_ts FROM hist

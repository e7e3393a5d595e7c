-- regression_alerts
WITH
-- include: _history_base
SELECT county, seq, ref, 'cvr_exceeds_votes' AS alert FROM deltas WHERE delta_cvr > delta_total UNION ALL SELECT county, seq, ref, 'registered_decreased' FROM deltas WHERE delta_active < 0 UNION ALL SELECT county, seq, ref, 'votes_decreased' FROM deltas WHERE delta_total < 0 UNION ALL SELECT county, seq, ref, 'cvr_decreased' FROM deltas WHERE delta_cvr < 0

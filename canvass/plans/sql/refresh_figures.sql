-- refresh_figures
WITH
-- include: _history_base
,
-- include: _site_base
, lost AS (
-- include: unmatched_allocations
),
raised AS (
  SELECT county, seq, list_sort(list(alert)) AS alerts FROM (
    SELECT county, seq, 'cvr_exceeds_votes' AS alert FROM deltas WHERE delta_cvr > delta_total
    UNION ALL SELECT county, seq, 'registered_decreased' FROM deltas WHERE delta_active < 0
    UNION ALL SELECT county, seq, 'votes_decreased' FROM deltas WHERE delta_total < 0
    UNION ALL SELECT county, seq, 'cvr_decreased' FROM deltas WHERE delta_cvr < 0) GROUP BY county, seq)
SELECT s.delivery_id, s.county, s.seq,
       (SELECT count(*) FROM rec x WHERE x.delivery_id = s.delivery_id AND x.match_status = 'votes_only') AS no_registration,
       (SELECT count(*) FROM scored x WHERE x.delivery_id = s.delivery_id AND x.active_voters > 0 AND x.pctvote > 100) AS overvoted,
       (SELECT count(*) FROM unmapped x WHERE x.delivery_id = s.delivery_id) AS no_polygon,
       (SELECT count(*) FROM details x WHERE x.delivery_id = s.delivery_id AND x.location_id IS NULL) AS unmatched_sites,
       (SELECT count(*) FROM lost x WHERE x.county = s.county) AS unmatched_allocations,
       d.delta_active, d.delta_total, d.delta_cvr, coalesce(r.alerts, []) AS alerts
FROM snap s JOIN deltas d ON d.county = s.county AND d.seq = s.seq
LEFT JOIN raised r ON r.county = s.county AND r.seq = s.seq

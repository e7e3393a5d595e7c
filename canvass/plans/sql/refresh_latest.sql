-- refresh_latest
WITH
-- include: _history_base
,
-- include: _site_base
, prows AS (SELECT delivery_id, count(*) + 1 AS n FROM attached GROUP BY delivery_id),
srows_n AS (SELECT delivery_id, count(*) AS n FROM cons GROUP BY delivery_id),
latest AS (SELECT arg_max(delivery_id, (modification_time, path)) AS delivery_id FROM listed GROUP BY county),
st8 AS (
  SELECT delivery_id, county, path,
         'Last Updated: ' || strftime(snapshot_time, '%-I:%M ') || lower(strftime(snapshot_time, '%p'))
            || ' on ' || strftime(snapshot_time, '%-m/%-d/%Y') AS updated_label,
         CASE WHEN NOT (hb AND hc AND hr) THEN 'incomplete'
              WHEN delivery_id IN (SELECT delivery_id FROM bad) THEN 'key_collision'
              ELSE 'published' END AS status
  FROM pres WHERE delivery_id IN (SELECT delivery_id FROM latest))
SELECT s.county, s.delivery_id, s.path, s.status, s.updated_label,
       (CASE WHEN s.status = 'published' THEN coalesce(p.n, 1) ELSE 0 END)::BIGINT AS precinct_rows,
       (CASE WHEN s.status = 'published' THEN coalesce(q.n, 0) ELSE 0 END)::BIGINT AS site_rows
FROM st8 s LEFT JOIN prows p ON p.delivery_id = s.delivery_id LEFT JOIN srows_n q ON q.delivery_id = s.delivery_id

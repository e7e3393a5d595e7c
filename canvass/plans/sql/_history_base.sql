-- include: _precinct_base
, listed AS (SELECT delivery_id, county, path, modification_time, length FROM deliveries WHERE suffix(path, '.zip')),
named AS (
  SELECT l.*, regexp_extract(path, '([^/]*)$', 1) AS file_name,
         '^(\d{2})(\d{2})(\d{4})_(\d{1,2})(\d{2})((?i:am|pm|noon))\.zip$' AS pat
  FROM listed l),
parts AS (
  SELECT *, regexp_full_match(file_name, pat) AS ok,
         TRY_CAST(regexp_extract(file_name, pat, 4) AS INTEGER) AS h12,
         TRY_CAST(regexp_extract(file_name, pat, 5) AS INTEGER) AS mi,
         lower(regexp_extract(file_name, pat, 6)) AS ampm,
         regexp_extract(file_name, pat, 1) || regexp_extract(file_name, pat, 2) || regexp_extract(file_name, pat, 3) AS ymd
  FROM named),
timed AS (
  SELECT delivery_id, county, path, modification_time, length, file_name,
         CASE WHEN ok AND h12 BETWEEN 1 AND 12 AND mi BETWEEN 0 AND 59
              THEN try_strptime(ymd, '%m%d%Y')
                   + to_hours((CASE WHEN h12 = 12 THEN 0 ELSE h12 END) + CASE WHEN ampm IN ('pm', 'noon') THEN 12 ELSE 0 END)
                   + to_minutes(mi) END AS archive_time
  FROM parts),
tl AS (
  SELECT *, 'Last Updated: ' || strftime(archive_time, '%-I:%M ') || lower(strftime(archive_time, '%p'))
            || ' on ' || strftime(archive_time, '%-m/%-d/%Y') AS updated_label,
         strftime(archive_time, '%Y-%m-%d_%I%p') AS run_stamp,
         coalesce(archive_time, modification_time) AS snapshot_time
  FROM timed),
pres AS (
  SELECT tl.*,
         delivery_id IN (SELECT delivery_id FROM ballot_counts) AS hb,
         delivery_id IN (SELECT delivery_id FROM center_ballots) AS hc,
         delivery_id IN (SELECT delivery_id FROM voter_registrations) AS hr
  FROM tl),
published AS (SELECT * FROM pres WHERE hb AND hc AND hr AND delivery_id NOT IN (SELECT delivery_id FROM bad)),
ext AS (SELECT delivery_id, first(extract_ts_raw ORDER BY line_no) AS extract_ts_raw FROM ballot_counts GROUP BY delivery_id),
hist_rows AS (
  SELECT area AS county, 'import' AS source, line_no AS ref, active_voters, total_votes, cvr, extract_ts_raw,
         0 AS kind, NULL::TIMESTAMP AS t1, NULL::TIMESTAMP AS t2
  FROM county_history
  UNION ALL
  SELECT p.county, 'delivery', p.delivery_id, t.active_voters, t.total_votes, t.cvr, e.extract_ts_raw,
         1, p.snapshot_time, p.modification_time
  FROM published p LEFT JOIN totals t ON t.delivery_id = p.delivery_id LEFT JOIN ext e ON e.delivery_id = p.delivery_id),
hist AS (
  SELECT county, row_number() OVER (PARTITION BY county ORDER BY kind, t1 NULLS FIRST, t2 NULLS FIRST, ref)::BIGINT AS seq,
         source, ref, active_voters, total_votes, cvr, extract_ts_raw,
         CASE WHEN regexp_full_match(extract_ts_raw, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
              THEN try_strptime(extract_ts_raw, '%Y-%m-%d %H:%M:%S.%g') END AS extract_ts
  FROM hist_rows),
deltas AS (
  SELECT county, seq, ref,
         active_voters - lag(active_voters) OVER w AS delta_active,
         total_votes - lag(total_votes) OVER w AS delta_total,
         cvr - lag(cvr) OVER w AS delta_cvr
  FROM hist WINDOW w AS (PARTITION BY county ORDER BY seq)),
snap AS (SELECT ref AS delivery_id, county, seq FROM hist WHERE source = 'delivery'),
cur AS (
  SELECT county, arg_max(delivery_id, (modification_time, path)) AS current_delivery_id, count(*)::BIGINT AS versions
  FROM published GROUP BY county),
pdeltas AS (
  SELECT r.delivery_id, s.county, r.precinct,
         lag(r.delivery_id) OVER w AS prev_delivery_id,
         r.total_votes - lag(r.total_votes) OVER w AS delta_total,
         r.active_voters - lag(r.active_voters) OVER w AS delta_active
  FROM rec r JOIN snap s ON s.delivery_id = r.delivery_id
  WINDOW w AS (PARTITION BY s.county, r.precinct ORDER BY s.seq))

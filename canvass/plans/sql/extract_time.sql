-- extract_time
SELECT delivery_id, extract_ts_raw,
       CASE WHEN regexp_full_match(extract_ts_raw, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
            THEN try_strptime(extract_ts_raw, '%Y-%m-%d %H:%M:%S.%g') END AS extract_ts
FROM (SELECT delivery_id, first(extract_ts_raw ORDER BY line_no) AS extract_ts_raw
      FROM ballot_counts GROUP BY delivery_id)

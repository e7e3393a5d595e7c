-- duplicate_profile
SELECT source, delivery_id, n_rows, n_distinct, n_rows - n_distinct AS surplus FROM (
  SELECT 'ballot_counts' AS source, delivery_id, count(*)::BIGINT AS n_rows, count(DISTINCT line_no)::BIGINT AS n_distinct
  FROM ballot_counts GROUP BY delivery_id
  UNION ALL
  SELECT 'voter_registrations', delivery_id, count(*), count(DISTINCT line_no) FROM voter_registrations GROUP BY delivery_id
  UNION ALL
  SELECT 'center_ballots', delivery_id, count(*), count(DISTINCT line_no) FROM center_ballots GROUP BY delivery_id)

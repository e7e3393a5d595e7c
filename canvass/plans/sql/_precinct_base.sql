b AS (SELECT DISTINCT ON (delivery_id, line_no) * FROM ballot_counts),
r AS (SELECT DISTINCT ON (delivery_id, line_no) * FROM voter_registrations),
bk AS (SELECT *, replace(replace(precinct, '.', ''), '-', '') AS key FROM b WHERE precinct IS NOT NULL),
rk AS (SELECT *, replace(replace(precinct, '.', ''), '-', '') AS key FROM r WHERE precinct IS NOT NULL),
coll AS (
  SELECT delivery_id, 'ballot_counts' AS source, key AS precinct,
         list_sort(list(DISTINCT precinct)) AS raw_keys, count(*)::BIGINT AS n_rows
  FROM bk GROUP BY delivery_id, key HAVING count(DISTINCT precinct) >= 2
  UNION ALL
  SELECT delivery_id, 'voter_registrations', key, list_sort(list(DISTINCT precinct)), count(*)::BIGINT
  FROM rk GROUP BY delivery_id, key HAVING count(*) >= 2),
bad AS (SELECT DISTINCT delivery_id FROM coll),
piv AS (
  SELECT delivery_id, key AS precinct,
    coalesce(sum(CASE WHEN return_method = 'Mail' THEN votes END), 0)::BIGINT AS mail,
    coalesce(sum(CASE WHEN return_method = 'Drop Box' THEN votes END), 0)::BIGINT AS drop_box,
    coalesce(sum(CASE WHEN return_method = 'Vote Center Drop Off' THEN votes END), 0)::BIGINT AS vote_center_drop_off,
    coalesce(sum(CASE WHEN voting_type = 'In Person Live Ballot' THEN votes END), 0)::BIGINT AS in_person,
    coalesce(sum(CASE WHEN voting_type = 'CVR' THEN votes END), 0)::BIGINT AS cvr,
    coalesce(sum(votes), 0)::BIGINT AS total_votes
  FROM bk GROUP BY delivery_id, key),
rec AS (
  SELECT coalesce(g.delivery_id, v.delivery_id) AS delivery_id,
         coalesce(g.precinct, v.precinct) AS precinct,
         CASE WHEN g.precinct IS NOT NULL AND v.precinct IS NOT NULL THEN 'matched'
              WHEN v.precinct IS NOT NULL THEN 'votes_only' ELSE 'registration_only' END AS match_status,
         coalesce(g.active_voters, 0)::BIGINT AS active_voters,
         coalesce(v.mail, 0)::BIGINT AS mail, coalesce(v.drop_box, 0)::BIGINT AS drop_box,
         coalesce(v.vote_center_drop_off, 0)::BIGINT AS vote_center_drop_off,
         coalesce(v.in_person, 0)::BIGINT AS in_person, coalesce(v.cvr, 0)::BIGINT AS cvr,
         coalesce(v.total_votes, 0)::BIGINT AS total_votes
  FROM (SELECT delivery_id, key AS precinct, coalesce(active_voters, 0) AS active_voters FROM rk
        WHERE delivery_id NOT IN (SELECT delivery_id FROM bad)) g
  FULL JOIN (SELECT * FROM piv WHERE delivery_id NOT IN (SELECT delivery_id FROM bad)) v
    ON g.delivery_id = v.delivery_id AND g.precinct = v.precinct),
scored AS (SELECT *, round_even(total_votes / nullif(active_voters, 0) * 100 * 10, 0) / 10 AS pctvote FROM rec),
turnout AS (SELECT * FROM scored WHERE pctvote <= 100),
labelled AS (
  SELECT *, printf('%.1f%%', pctvote) AS pct_votes_cast,
    CASE WHEN total_votes = 0 THEN 'n/a' ELSE printf('%.1f%% (%d)', round_even(mail / total_votes * 100 * 10, 0) / 10, mail) END AS pct_mail,
    CASE WHEN total_votes = 0 THEN 'n/a' ELSE printf('%.1f%% (%d)', round_even(drop_box / total_votes * 100 * 10, 0) / 10, drop_box) END AS pct_drop_box,
    CASE WHEN total_votes = 0 THEN 'n/a' ELSE printf('%.1f%% (%d)', round_even(in_person / total_votes * 100 * 10, 0) / 10, in_person) END AS pct_poll,
    CASE WHEN total_votes = 0 THEN 'n/a' ELSE printf('%.1f%% (%d)', round_even(vote_center_drop_off / total_votes * 100 * 10, 0) / 10, vote_center_drop_off) END AS pct_vote_center_drop_off
  FROM turnout),
active AS (
  SELECT d.delivery_id, d.county FROM deliveries d
  WHERE d.delivery_id IN (SELECT delivery_id FROM ballot_counts UNION SELECT delivery_id FROM voter_registrations)
    AND d.delivery_id NOT IN (SELECT delivery_id FROM bad)),
attached AS (
  SELECT a.delivery_id, a.county, s.shape_id, s.precinct, l.active_voters, l.total_votes, l.cvr, l.pctvote,
         l.pct_votes_cast, l.pct_mail, l.pct_drop_box, l.pct_poll, l.pct_vote_center_drop_off
  FROM active a JOIN precinct_shapes s ON s.county = a.county
  LEFT JOIN labelled l ON l.delivery_id = a.delivery_id AND l.precinct = s.precinct),
unmapped AS (
  SELECT t.delivery_id, t.precinct, t.active_voters, t.total_votes, t.pctvote
  FROM turnout t LEFT JOIN deliveries d ON d.delivery_id = t.delivery_id
  WHERE NOT EXISTS (SELECT 1 FROM precinct_shapes s WHERE s.county = d.county AND s.precinct = t.precinct)),
bt AS (
  SELECT delivery_id,
    coalesce(sum(CASE WHEN return_method = 'Mail' THEN votes END), 0)::BIGINT AS mail,
    coalesce(sum(CASE WHEN return_method = 'Drop Box' THEN votes END), 0)::BIGINT AS drop_box,
    coalesce(sum(CASE WHEN return_method = 'Vote Center Drop Off' THEN votes END), 0)::BIGINT AS vote_center_drop_off,
    coalesce(sum(CASE WHEN voting_type = 'In Person Live Ballot' THEN votes END), 0)::BIGINT AS in_person,
    coalesce(sum(CASE WHEN voting_type = 'CVR' THEN votes END), 0)::BIGINT AS cvr,
    coalesce(sum(votes), 0)::BIGINT AS total_votes
  FROM b GROUP BY delivery_id),
rt AS (SELECT delivery_id, coalesce(sum(active_voters), 0)::BIGINT AS active_voters FROM r GROUP BY delivery_id),
totals AS (
  SELECT coalesce(bt.delivery_id, rt.delivery_id) AS delivery_id, d.county, rt.active_voters, bt.total_votes,
         bt.mail, bt.drop_box, bt.vote_center_drop_off, bt.in_person, bt.cvr
  FROM bt FULL JOIN rt ON bt.delivery_id = rt.delivery_id
  LEFT JOIN deliveries d ON d.delivery_id = coalesce(bt.delivery_id, rt.delivery_id)),
shares AS (
  SELECT delivery_id, county,
    coalesce(CASE WHEN total_votes IS NOT NULL THEN printf('%.1f%%', round_even(total_votes / nullif(active_voters, 0) * 100 * 10, 0) / 10) END, 'n/a') AS pct_votes_cast,
    CASE WHEN coalesce(total_votes, 0) = 0 THEN 'n/a' ELSE printf('%.1f%% (%s)', round_even(mail / total_votes * 100 * 10, 0) / 10, format('{:,}', mail)) END AS pct_mail,
    CASE WHEN coalesce(total_votes, 0) = 0 THEN 'n/a' ELSE printf('%.1f%% (%s)', round_even(drop_box / total_votes * 100 * 10, 0) / 10, format('{:,}', drop_box)) END AS pct_drop_box,
    CASE WHEN coalesce(total_votes, 0) = 0 THEN 'n/a' ELSE printf('%.1f%% (%s)', round_even(in_person / total_votes * 100 * 10, 0) / 10, format('{:,}', in_person)) END AS pct_poll,
    CASE WHEN coalesce(total_votes, 0) = 0 THEN 'n/a' ELSE printf('%.1f%% (%s)', round_even(vote_center_drop_off / total_votes * 100 * 10, 0) / 10, format('{:,}', vote_center_drop_off)) END AS pct_vote_center_drop_off,
    format('{:,}', active_voters) AS active_voters_label,
    format('{:,}', total_votes) AS total_votes_label,
    format('{:,}', cvr) AS cvr_label
  FROM totals)

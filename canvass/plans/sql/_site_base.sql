cb AS (SELECT DISTINCT ON (delivery_id, line_no) * FROM center_ballots),
st AS (
  SELECT delivery_id, vote_location_name AS name, vote_location_address AS address,
         coalesce(sum(votes), 0)::BIGINT AS votes
  FROM cb WHERE vote_location_name IS NOT NULL AND vote_location_address IS NOT NULL
  GROUP BY delivery_id, vote_location_name, vote_location_address),
n0 AS (SELECT DISTINCT vote_location_name AS raw, vote_location_name AS v FROM center_ballots
       WHERE vote_location_name IS NOT NULL),
n1 AS (SELECT raw, CASE WHEN contains(v, 'DOCKWEILER') THEN 'DOCKWEILER YOUTH CENTER - COMMUNITY ROOMS A, B AND C' ELSE v END AS v FROM n0),
n2 AS (SELECT raw, CASE WHEN contains(v, 'FLEX VOTE') THEN replace(v, ' - RR/CC', '') ELSE v END AS v FROM n1),
n3 AS (SELECT raw, CASE WHEN contains(v, 'FOUR POINTS BY SHERATON LA WESTSIDE') THEN replace(v, ' AND ', '/') ELSE v END AS v FROM n2),
n4 AS (SELECT raw, CASE WHEN contains(v, 'LENNOX PARK - COMMUNITY ROOM') THEN replace(v, ' AND ', '&') ELSE v END AS v FROM n3),
n5 AS (SELECT raw, CASE WHEN contains(v, 'LOS ANGELES MISSION COLLEGE') THEN replace(v, ' 1', '') ELSE v END AS v FROM n4),
n6 AS (SELECT raw, CASE WHEN contains(v, 'MOBILE VOTE CENTER') THEN replace(v, ' - RR/CC', '') ELSE v END AS v FROM n5),
n7 AS (SELECT raw, CASE WHEN contains(v, 'POP UP') THEN replace(v, ' - RR/CC', '') ELSE v END AS v FROM n6),
n8 AS (SELECT raw, CASE WHEN contains(v, 'SKIRBALL') THEN replace(v, ' 1', '') ELSE v END AS v FROM n7),
n9 AS (SELECT raw, CASE WHEN contains(v, 'DOROTHY CHANDLER') THEN replace(v, 'CHANDLER', 'CHANDLER,') ELSE v END AS v FROM n8),
names AS (SELECT raw AS raw_name, v AS clean_name FROM n9),
ct AS (
  SELECT s.delivery_id, n.clean_name AS name, sum(s.votes)::BIGINT AS votes,
         list_sort(list(DISTINCT s.name)) AS raw_names
  FROM st s JOIN names n ON n.raw_name = s.name GROUP BY s.delivery_id, n.clean_name),
sd AS (SELECT DISTINCT delivery_id FROM center_ballots),
vc AS (SELECT *, count(*) OVER (PARTITION BY county, name) AS n_named FROM vote_centers),
srows AS (SELECT sd.delivery_id, vc.location_id, vc.county, vc.name, vc.address, vc.hours, vc.n_named
          FROM sd JOIN deliveries d ON d.delivery_id = sd.delivery_id JOIN vc ON vc.county = d.county),
details AS (
  SELECT s.delivery_id, s.location_id, s.name, s.address, coalesce(c.votes, 0)::BIGINT AS votes, s.hours,
         NULL::VARCHAR AS reason, NULL::VARCHAR[] AS raw_names
  FROM srows s LEFT JOIN ct c ON c.delivery_id = s.delivery_id AND c.name = s.name AND s.n_named = 1
  UNION ALL
  SELECT c.delivery_id, NULL::BIGINT, c.name, NULL::VARCHAR, c.votes, NULL::VARCHAR,
         CASE WHEN EXISTS (SELECT 1 FROM srows s WHERE s.delivery_id = c.delivery_id AND s.name = c.name AND s.n_named > 1)
              THEN 'ambiguous' ELSE 'no_site' END,
         c.raw_names
  FROM ct c
  WHERE NOT EXISTS (SELECT 1 FROM srows s WHERE s.delivery_id = c.delivery_id AND s.name = c.name AND s.n_named = 1)),
alloc1 AS (
  SELECT vote_center_sos_id AS location_id, any_value(size) AS size, any_value(bmd_allocated) AS bmd_allocated,
         any_value(epollbook_allocated) AS epollbook_allocated
  FROM center_allocations WHERE vote_center_sos_id IS NOT NULL GROUP BY vote_center_sos_id HAVING count(*) = 1),
equipped AS (
  SELECT d.*, a.size, a.bmd_allocated, a.epollbook_allocated
  FROM details d LEFT JOIN alloc1 a ON a.location_id = d.location_id),
cons AS (
  SELECT delivery_id, address, min(location_id) AS location_id, first(name ORDER BY location_id) AS name,
         first(hours ORDER BY location_id) AS hours, first(size ORDER BY location_id) AS size,
         coalesce(sum(votes), 0)::BIGINT AS votes, coalesce(sum(bmd_allocated), 0)::BIGINT AS bmd_allocated,
         coalesce(sum(epollbook_allocated), 0)::BIGINT AS epollbook_allocated,
         bool_and(bmd_allocated IS NOT NULL AND epollbook_allocated IS NOT NULL) AS allocation_complete,
         count(*)::BIGINT AS n_sites
  FROM equipped WHERE address IS NOT NULL GROUP BY delivery_id, address),
site_labelled AS (
  SELECT *,
    CASE WHEN hours IS NULL THEN NULL WHEN contains(hours, 'OCTOBER 24') THEN 'Eleven-Day' ELSE 'Five-Day' END AS vote_center_type,
    CASE WHEN name IS NULL THEN NULL ELSE coalesce(list_aggregate(list_transform(regexp_extract_all(lower(name), '\pL+|\PL+'), lambda p: upper(p[1]) || p[2:]), 'string_agg', ''), '') END AS name_title,
    CASE WHEN size IS NULL THEN NULL ELSE coalesce(list_aggregate(list_transform(regexp_extract_all(lower(size), '\pL+|\PL+'), lambda p: upper(p[1]) || p[2:]), 'string_agg', ''), '') END AS size_title
  FROM cons)

-- class_legend
WITH
-- include: _precinct_base
, cls AS (SELECT delivery_id, (CASE WHEN pctvote IS NULL OR pctvote <= 1 THEN 0 WHEN pctvote > 90 THEN 10 ELSE ceil(pctvote / 10) END)::BIGINT AS c FROM attached), grid AS (SELECT d.delivery_id, k::BIGINT AS class FROM (SELECT DISTINCT delivery_id FROM cls) d, range(0, 11) t(k)) SELECT g.delivery_id, g.class, ['#C4CACF', '#fcffdd', '#e6f9d5', '#c6edc8', '#9adcbb', '#59c8b2', '#00b1ae', '#0095af', '#0073ad', '#00468b', '#26185f'][g.class + 1] AS colour, ['No Data', '< 10%', '10-19%', '20-29%', '30-39%', '40-49%', '50-59%', '60-69%', '70-79%', '80-89%', '> 90%'][g.class + 1] AS label, CASE WHEN g.class = 0 THEN NULL WHEN g.class = 1 THEN 1.0 ELSE 10.0 * (g.class - 1) END AS lower_bound, CASE WHEN g.class = 10 THEN NULL WHEN g.class = 0 THEN 1.0 ELSE 10.0 * g.class END AS upper_bound, (SELECT count(*) FROM cls c WHERE c.delivery_id = g.delivery_id AND c.c = g.class)::BIGINT AS n_precincts FROM grid g

-- turnout_classes
WITH
-- include: _precinct_base
SELECT delivery_id, shape_id, c AS class, ['#C4CACF', '#fcffdd', '#e6f9d5', '#c6edc8', '#9adcbb', '#59c8b2', '#00b1ae', '#0095af', '#0073ad', '#00468b', '#26185f'][c + 1] AS colour FROM (SELECT delivery_id, shape_id, (CASE WHEN pctvote IS NULL OR pctvote <= 1 THEN 0 WHEN pctvote > 90 THEN 10 ELSE ceil(pctvote / 10) END)::BIGINT AS c FROM attached)

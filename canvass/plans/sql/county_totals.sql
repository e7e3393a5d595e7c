-- county_totals
WITH
-- include: _precinct_base
SELECT * FROM totals

-- county_shares
WITH
-- include: _precinct_base
SELECT * FROM shares

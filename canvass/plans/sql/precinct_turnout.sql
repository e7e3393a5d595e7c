-- precinct_turnout
WITH
-- include: _precinct_base
SELECT * FROM turnout

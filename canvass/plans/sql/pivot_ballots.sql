-- pivot_ballots
WITH
-- include: _precinct_base
SELECT * FROM piv

-- unmapped_precincts
WITH
-- include: _precinct_base
SELECT * FROM unmapped

-- attach_boundaries
WITH
-- include: _precinct_base
SELECT * FROM attached

-- key_collisions
WITH
-- include: _precinct_base
SELECT * FROM coll

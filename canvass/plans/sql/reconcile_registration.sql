-- reconcile_registration
WITH
-- include: _precinct_base
SELECT * FROM rec

-- site_totals
WITH
-- include: _site_base
SELECT * FROM st

-- clean_site_names
WITH
-- include: _site_base
SELECT * FROM names

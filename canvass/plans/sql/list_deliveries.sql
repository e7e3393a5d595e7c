-- list_deliveries
WITH
-- include: _history_base
SELECT * FROM listed

-- site_descriptions
WITH
-- include: _site_base
SELECT delivery_id, address, concat_ws(chr(10), coalesce(vote_center_type, 'n/a') || ' Vote Center: ' || coalesce(name_title, 'n/a'), 'Number of In-person Votes Cast: ' || coalesce(votes::VARCHAR, 'n/a'), 'Vote Center Location: ' || coalesce(address, 'n/a'), 'Vote Center Size: ' || coalesce(size_title, 'n/a'), 'Number of E-Poll Books Available: ' || coalesce(epollbook_allocated::VARCHAR, 'n/a'), 'Number of Ballot Marking Devices Available: ' || coalesce(bmd_allocated::VARCHAR, 'n/a')) AS description FROM site_labelled

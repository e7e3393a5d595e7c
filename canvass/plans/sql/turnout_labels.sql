-- turnout_labels
WITH
-- include: _precinct_base
SELECT delivery_id, precinct, pct_votes_cast, pct_mail, pct_drop_box, pct_poll, pct_vote_center_drop_off FROM labelled

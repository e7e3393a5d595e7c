"""The stored table of each precinct's latest figures, merged in several orders. All rows are made up for the test."""

import datetime
from itertools import permutations

from canvass.operators.precinct_history import merge_current, upsert_rows
from canvass.session import new_work_dir

RECONCILED = "delivery_id long, precinct string, match_status string, active_voters long, total_votes long"


def test_any_order_and_replays_give_one_table(spark):
    day = lambda d: datetime.datetime(2026, 11, d)
    published = spark.createDataFrame(
        [(1, "Ash", day(4), day(4)), (2, "Ash", day(6), day(6)), (3, "Ash", day(5), day(9)), (4, "Elm", day(4), day(4))],
        "delivery_id long, county string, snapshot_time timestamp_ntz, modification_time timestamp_ntz")
    rows = spark.createDataFrame(
        [(1, "A", "matched", 100, 10), (1, "B", "matched", 50, 5), (2, "A", "matched", 100, 30),
         (3, "A", "matched", 100, 20), (3, "B", "votes_only", 0, 6), (4, "A", "matched", 10, 1)], RECONCILED)
    want = [("Ash", "A", 2, "matched", 100, 30, 30.0), ("Ash", "B", 3, "votes_only", 0, 6, None), ("Elm", "A", 4, "matched", 10, 1, 10.0)]
    for order in [*permutations([1, 2, 3])][::2]:
        path = new_work_dir(spark, "current")
        for delivery in (4, *order, order[0]):
            found = merge_current(upsert_rows(rows.where(f"delivery_id = {delivery}"), published), path)
        assert sorted(map(tuple, found.collect())) == want

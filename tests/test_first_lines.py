"""Rows that collisions and extract times are found from: few, however many lines a delivery has."""

from canvass.operators import ballots as B


def test_only_lines_of_repeated_keys_are_compared(spark):
    rows = [(1, 2, "01.A"), (1, 3, "01-A"), (1, 4, "02A"), (1, 5, "02A"), (1, 5, "02A"), (2, 2, "01A"), (2, 2, "01A"), (2, 3, None),
            (2, 4, None), (None, 2, "3A"), (None, None, "3A"), (None, 2, "4.A"), (None, 2, "4A")]
    lines = spark.createDataFrame(rows, "delivery_id long, line_no long, precinct string")
    found = lambda by_line: sorted({(r["delivery_id"] or 0, r["precinct"]) for r in B.repeated_key_lines(lines, by_line).collect()})
    assert found(by_line=False) == [(0, "4.A"), (0, "4A"), (1, "01-A"), (1, "01.A")]
    assert found(by_line=True) == [(0, "3A"), (0, "4.A"), (0, "4A"), (1, "01-A"), (1, "01.A"), (1, "02A")]


def test_extract_time_needs_one_row_for_each_stamp(spark):
    early, late = "2026-11-04 09:00:00.000", "27:56.4"
    rows = [(1, k, early if k < 50 else late) for k in range(2, 100)] + [(2, 2, None), (2, 3, early)]
    first = B.stamp_first_lines(spark.createDataFrame(rows, "delivery_id long, line_no long, extract_ts_raw string"))
    assert first.count() == 4
    assert {(r["delivery_id"], r["extract_ts_raw"]) for r in B.extract_time(first).collect()} == {(1, early), (2, None)}

"""Properties of the scalar functions over generated inputs."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from canvass.functions import percent, title_case, turnout_class


def _round_half_even_tenth(num: int, den: int) -> float:
    """Expected value: num/den*100 in double arithmetic, then ties to even on the tenth, exactly."""
    x = num / den * 100 * 10
    return float(round(Fraction(x))) / 10


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20000), st.integers(0, 20000)), min_size=1, max_size=40))
def test_percent_rounds_ties_to_even(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.p for r in df.select(percent("n", "d").alias("p")).collect()]
    want = [None if d == 0 else _round_half_even_tenth(n, d) for n, d in pairs]
    assert got == want


def _title(text: str) -> str:
    out, prev_letter = [], False
    for ch in text.lower():
        out.append(ch.upper() if ch.isalpha() and not prev_letter else ch)
        prev_letter = ch.isalpha()
    return "".join(out)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ ÑéÉ'.-&/319", max_size=20), min_size=1, max_size=30))
def test_title_case_upper_after_any_non_letter(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.c for r in df.select(title_case("t").alias("c")).collect()]
    assert got == [_title(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(0, 150).map(lambda v: round(v, 1))),
                min_size=1, max_size=40))
def test_turnout_class_edges_are_upper_inclusive(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = [r.c for r in df.select(turnout_class("p").alias("c")).collect()]

    def want(v):
        if v is None or v <= 1:
            return 0
        if v > 90:
            return 10
        return 1 if v <= 10 else -(-int(v * 10) // 100)

    assert got == [want(v) for v in values]

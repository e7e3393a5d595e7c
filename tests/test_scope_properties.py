"""Results do not depend on partitioning, and one run over many counties equals
separate runs per county."""

import pytest
from pyspark.sql import functions as F

from canvass.operators import ballots as B
from canvass.operators import precincts as P
from canvass.tables import Tables
from tests.conftest import scale_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_pivot_independent_of_partitioning(spark, parts):
    t = Tables(spark, scale_dir("odd"))
    base = B.pivot_ballots(B.ballot_line_sums(t.ballot_counts))
    shuffled = B.pivot_ballots(B.ballot_line_sums(t.ballot_counts.repartition(parts)))
    assert _rows(shuffled) == _rows(base)


def test_one_run_equals_runs_per_county(spark):
    t = Tables(spark, scale_dir("sf0.001"))

    def reconcile(ballots, registrations):
        bs, rs = B.ballot_line_sums(ballots), B.registration_line_sums(registrations)
        rejected = B.key_collisions(bs, rs).select("delivery_id").distinct()
        return P.reconcile_registration(B.pivot_ballots(bs), rs, rejected)

    whole = reconcile(t.ballot_counts, t.voter_registrations)
    counties = [r.county for r in t.deliveries.select("county").distinct().collect()]
    for county in counties:
        ids = t.deliveries.where(F.col("county") == county).select("delivery_id")
        alone = reconcile(t.ballot_counts.join(ids, "delivery_id", "left_semi"),
                          t.voter_registrations.join(ids, "delivery_id", "left_semi"))
        assert _rows(alone) == _rows(whole.join(ids, "delivery_id", "left_semi"))

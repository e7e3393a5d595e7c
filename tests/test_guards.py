"""Guards that stop a publish: repeated precinct shapes, failed conservation checks."""

import pytest
from pyspark.errors import PySparkException

from canvass.operators import precincts as P
from canvass.operators import sites as S


def test_repeated_precinct_shape_fails_naming_it(spark):
    shapes = spark.createDataFrame(
        [(1, "Ashby", "0012A"), (2, "Ashby", "0012A"), (3, "Brill", "0012A")],
        "shape_id long, county string, precinct string")
    deliveries = spark.createDataFrame([(7, "Ashby")], "delivery_id long, county string")
    with pytest.raises(PySparkException, match="Ashby: 0012A"):
        P.delivery_shapes(shapes, deliveries).collect()
    ok = P.delivery_shapes(shapes.where("shape_id != 2"), deliveries).collect()
    assert [(r.delivery_id, r.shape_id) for r in ok] == [(7, 1)]


def test_strict_check_fails_naming_the_delivery(spark):
    checks = spark.createDataFrame([(7, 10, 10, True), (8, 10, 9, False)],
                                   "delivery_id long, votes_before long, votes_after long, ok boolean")
    with pytest.raises(PySparkException, match="vote conservation failed for delivery 8"):
        S.enforce(checks, "vote conservation").collect()
    assert S.enforce(checks.where("ok"), "vote conservation").count() == 1

import math

from pyspark.sql import functions as F

from gridlake.functions.numeric import exact_sum


def _sum(spark, *values):
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    return rows.agg(exact_sum(F.col("v"))).first()[0]


def test_sums_hold_every_value(spark):
    assert _sum(spark, 2e12, 5.0) == 2e12 + 5
    assert _sum(spark, math.inf, 1.0, None) == math.inf
    assert math.isnan(_sum(spark, math.nan, 1.0))
    assert math.isclose(_sum(spark, 1e-7, 2e-7, 0.25), 0.2500003, rel_tol=1e-12)
    assert _sum(spark, None, None) is None
    assert _sum(spark, 0.1, 0.2, -0.3) == 0.0

"""The mean speed of a truck-day: values as delivered, rounded once."""

import pytest

from fleetlake.operators.summary import mean_2dp_sql


@pytest.mark.parametrize("speeds, mean", [
    ([0.004, 0.004, 0.007], 0.01), ([1e19], 1e19), ([1e300, 1e300], 1e300), ([None], None), ([0.5, None, 0.51], 0.51),
    ([1.005, 1.005], 1.01),
])
def test_mean_is_rounded_once(spark, speeds, mean):
    rows = spark.createDataFrame([(s,) for s in speeds], "speed double")
    assert rows.selectExpr(f"{mean_2dp_sql('speed')} AS m").first().m == mean

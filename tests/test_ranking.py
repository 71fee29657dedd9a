"""The distributed rank equals rank() over a window, ties and NULLs included."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlake.operators.ranking import rank_desc

values = st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, 2.75, 2.75, 13.0, 250.2]),
                   st.floats(min_value=0, max_value=500, allow_nan=False))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 2), values), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_rank_desc_matches_window_rank(spark, data):
    # made-up rows: group, key, value
    df = spark.createDataFrame([(g, i, k, v) for i, (g, k, v) in enumerate(data)],
                               "g string, id int, k int, v double")
    w = Window.partitionBy("g", "k").orderBy(F.col("v").desc_nulls_last())
    want = sorted((r["id"], r["rank"]) for r in df.withColumn("rank", F.rank().over(w)).collect())
    got = sorted((r["id"], r["rank"]) for r in rank_desc(df, ["g", "k"], "v", width=10.0).collect())
    assert got == want

"""Generated inputs: the adaptive prefix scan equals one window per key, whatever the bucket target."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.scan import prefix_scan, spread_time

T0 = dt.datetime(2024, 3, 4)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
        st.integers(min_value=0, max_value=50),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=5)),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, target=st.integers(min_value=1, max_value=9), include=st.booleans(), rev=st.booleans())
def test_scan_equals_window(spark, rows, target, include, rev):
    data = [(k, i, T0 + dt.timedelta(seconds=t), v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, id long, t timestamp, v int")
    order = [F.col("t"), F.col("id")]
    got = prefix_scan(df, ["k"], order, spread_time("t", target),
                      {"s": ("sum", F.col("v")), "m": ("max", F.col("v")), "c": ("count", F.lit(1))},
                      include_current=include, reverse=rev)
    base = Window.partitionBy("k").orderBy(*[o.desc() for o in order] if rev else order)
    w = base.rowsBetween(Window.unboundedPreceding, 0 if include else -1)
    want = df.select("id", F.sum("v").over(w).alias("s"), F.max("v").over(w).alias("m"),
                     F.count(F.lit(1)).over(w).alias("c"))
    assert {r.id: (r.s, r.m, r.c) for r in got.select("id", "s", "m", "c").collect()} == {
        r.id: (r.s, r.m, r.c) for r in want.collect()
    }

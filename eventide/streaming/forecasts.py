"""Travel minutes forecast as rides start, by models that learn from rides as they end.

One model belongs to each destination cell and heading: minutes per kilometre through the origin. Its sums are
kept in keyed state, so a job that was stopped goes on as if it never had been. Models are dealt over ``SHARES``
keys, since a call of the state costs far more than the few rows that a batch has for one model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.plans.rides import cleanse_rides, travel_features
from eventide.streaming.replay import use_large_state

SHARES = 256
MODEL = ["cell", "sector"]
SUMS = ["n", "sxx", "sxy"]
EARLIER = -1 << 62
_LEARNT = np.dtype([("cell", "i4"), ("sector", "i4"), ("arrived_us", "i8"), ("n", "i8"), ("sxx", "f8"), ("sxy", "f8")])


class _Forecast(StatefulProcessor):
    """Each start meets the sums of the ends that arrived strictly before it, also those of earlier batches."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        # Ends that arrived at a model's last instant are a row of their own: a start of that same instant must not see them yet.
        self._learnt = handle.getValueState("learnt", "rows binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        rides = pd.concat(list(rows), ignore_index=True).sort_values(["arrived_us", "ride_id"])
        ends, starts = rides[~rides["is_start"]], rides[rides["is_start"]]
        kept = self._learnt.get()
        old = pd.DataFrame(np.frombuffer(kept[0] if kept else b"", _LEARNT))
        new = ends[[*MODEL, "arrived_us"]].assign(n=1, sxx=ends["km"] ** 2, sxy=ends["km"] * ends["minutes"])
        learnt = pd.concat([old, new.astype(old.dtypes)]).groupby(["arrived_us", *MODEL], as_index=False)[SUMS].sum()
        if len(ends):
            last = learnt["arrived_us"] == learnt.groupby(MODEL)["arrived_us"].transform("max")
            state = learnt.assign(arrived_us=learnt["arrived_us"].where(last, EARLIER)).groupby([*MODEL, "arrived_us"], as_index=False)[SUMS].sum()
            self._learnt.update((state[list(_LEARNT.names)].to_records(index=False).astype(_LEARNT).tobytes(),))

        learnt[SUMS] = learnt.groupby(MODEL)[SUMS].cumsum()
        met = pd.merge_asof(starts, learnt.astype({x: starts[x].dtype for x in MODEL}), on="arrived_us", by=MODEL, allow_exact_matches=False)
        known = (met["n"] >= 2) & (met["sxx"] != 0)
        predicted = np.trunc(met["km"] * met["sxy"] / met["sxx"].where(known, 1)).where(known, -1)
        yield pd.DataFrame({"ride_id": met["ride_id"], "predicted": predicted.astype("Int32"), "actual": np.nan})
        yield pd.DataFrame({"ride_id": ends["ride_id"], "predicted": pd.array([None] * len(ends), "Int32"), "actual": ends["minutes"]})

    def close(self) -> None:
        pass


def forecast(rides: DataFrame) -> DataFrame:
    """A row with ``predicted`` (minutes, -1 if too little is known) for each start, one with ``actual`` for each end.

    ``rides`` is a stream with ``arrived_at``, later batches holding later arrivals; rows outside the city are left out and
    repeated rows change nothing. The rows of one batch for one share of the models are held together, so size batches to that.
    """
    use_large_state(rides.sparkSession)
    rows = travel_features(cleanse_rides(rides).dropDuplicates(["ride_id", "is_start"])).select(
        F.pmod(F.xxhash64(*MODEL), F.lit(SHARES)).alias("share"),
        *MODEL, "ride_id", "is_start", "km", "minutes", F.unix_micros("arrived_at").alias("arrived_us"))
    return rows.groupBy("share").transformWithStateInPandas(
        _Forecast(), "ride_id long, predicted int, actual double", "append", "none")


def forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Each started ride's forecast with its real time beside it, null while the ride hasn't ended."""
    rides = spark.read.parquet(path).groupBy("ride_id").agg(
        F.max("predicted").alias("predicted"), F.max(F.nanvl("actual", F.lit(None))).alias("actual"))
    return rides.where("predicted is not null")

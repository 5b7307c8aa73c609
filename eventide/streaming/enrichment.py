"""Trades enriched with customer data while both arrive, and corrected when better data lands.

Each trade is written at once with the versions known by then: the one that arrived last before the trade, and
the one valid at the trade's time. When a version lands later that fits an earlier trade better, the trade is
written again as a further revision. There is no time limit for that. :func:`current` gives each trade as it
stands.

State is kept by share. A share holds many customers, which are matched together, since a call of the state costs far
more than the few rows that a batch has for one customer. Its trades are kept in blocks of a day of trade time, and only
blocks that a batch touches are loaded. Trades of one customer are dealt over ``PARTS`` shares, each of which gets all of the
customer's versions, so a customer with a large part of all trades isn't one task's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.streaming.replay import use_large_state

SHARES = 512
PARTS = 8
BLOCK_US = 24 * 3600 * 1_000_000

_OUTPUT = ("trade_id long, revision long, ts_us long, customer_id long, info string, first_us long, first_customer_info string, "
           "version_us long, customer_info string")
_VERSION = ["customer_id", "ts_us", "arrived_us", "info"]
_TRADE = ["trade_id", *_VERSION]


def _table(columns: list[str], parts: list[tuple]) -> pd.DataFrame:
    """Rows kept as one tuple of arrays for each part."""
    return pd.DataFrame({name: pd.Series([x for part in parts for x in part[i]], dtype=object if name == "info" else "int64")
                         for i, name in enumerate(columns)})


def match(trades: pd.DataFrame, versions: pd.DataFrame) -> pd.DataFrame:
    """Each trade with its customer's version that arrived last before it (``first_``) and the one valid at its time (``valid_``).

    Of versions that arrived or became valid at one time the greatest counts; a missing info comes before all others.
    """
    versions = versions.assign(known=versions["info"].notna(), text=versions["info"].fillna(""))
    for name, order, other, exact in (("first", "arrived_us", "ts_us", False), ("valid", "ts_us", "arrived_us", True)):
        found = versions.sort_values([order, other, "known", "text"])
        found = found.assign(at=found["ts_us"])[["customer_id", order, "at", "info", "new"]].rename(
            columns={x: f"{name}_{x}" for x in ("at", "info", "new")})
        trades = pd.merge_asof(trades.sort_values(order), found, on=order, by="customer_id", allow_exact_matches=exact)
    return trades


class _Enrich(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self._versions = handle.getListState("versions", "customer array<long>, ts array<long>, arrived array<long>, info array<string>")
        self._trades = handle.getMapState(
            "trades", "block long", "id array<long>, customer array<long>, ts array<long>, arrived array<long>, info array<string>")
        self._latest = handle.getValueState("latest", "arrived long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        batch["info"] = batch["info"].astype(object).where(batch["info"].notna(), None)
        known = _table(_VERSION, list(self._versions.get()))
        versions = pd.concat([known.assign(new=False), batch.loc[~batch["is_trade"], _VERSION].assign(new=True)], ignore_index=True)
        versions = versions.drop_duplicates(_VERSION)
        new = versions[versions["new"]]
        if len(new):
            self._versions.appendList([tuple(new[x].tolist() for x in _VERSION)])
        found = []
        for stored in self._overtaken(versions) if len(new) else []:
            again = match(stored, versions)
            found.append(again[again["first_new"].eq(True) | again["valid_new"].eq(True)])
        trades = self._unseen(batch.loc[batch["is_trade"], _TRADE])
        if len(trades):
            self._latest.update((max(int(trades["arrived_us"].max()), self._last_arrival()),))
            found.append(match(trades, versions))
        for part in found:
            # A trade is written again only if there are more versions than before.
            yield pd.DataFrame({
                "trade_id": part["trade_id"], "revision": len(versions), "ts_us": part["ts_us"], "customer_id": part["customer_id"],
                "info": part["info"], "first_us": part["first_at"].astype("Int64"), "first_customer_info": part["first_info"],
                "version_us": part["valid_at"].astype("Int64"), "customer_info": part["valid_info"]})

    def _last_arrival(self) -> int:
        latest = self._latest.get()
        return latest[0] if latest else -1 << 62

    def _overtaken(self, versions: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Blocks of known trades that a new version may fit better, without the trades of other customers."""
        # A version can suit trades from its own time to that of the next version; if trades overtook it, any trade.
        versions = versions.sort_values("ts_us")
        until = versions.groupby("customer_id")["ts_us"].shift(-1, fill_value=1 << 62)
        new = versions["new"]
        first, last = versions.loc[new, "ts_us"] // BLOCK_US, until[new] // BLOCK_US
        everywhere = versions.loc[new, "arrived_us"].min() < self._last_arrival()
        for block in [b for b, in self._trades.keys()]:
            if everywhere or ((first <= block) & (block <= last)).any():
                stored = _table(_TRADE, [self._trades.getValue((block,))])
                yield stored[stored["customer_id"].isin(versions.loc[new, "customer_id"])]

    def _unseen(self, trades: pd.DataFrame) -> pd.DataFrame:
        """Trades not seen before, which join their block's."""
        unseen = [trades[:0]]
        for block, group in trades.drop_duplicates("trade_id").groupby(trades["ts_us"] // BLOCK_US):
            stored = self._trades.getValue((int(block),)) if self._trades.containsKey((int(block),)) else [[] for _ in _TRADE]
            group = group[~group["trade_id"].isin(stored[0])]
            if len(group):
                self._trades.updateValue((int(block),), tuple([*old, *group[x].tolist()] for old, x in zip(stored, _TRADE)))
                unseen.append(group)
        return pd.concat(unseen)

    def close(self) -> None:
        pass


def enrich(trades: DataFrame, versions: DataFrame) -> DataFrame:
    """Revisions of trades from a stream of trades and one of customer versions, both with ``arrived_at``.

    Repeated trades (by ``trade_id``) and versions change nothing. How the input is cut into batches decides how many
    revisions a trade has, never its last one. The rows of one batch for one share are held together, so size batches to that.
    """
    use_large_state(trades.sparkSession)

    def share(part: Column) -> Column:
        return F.pmod(F.xxhash64("customer_id", part), F.lit(SHARES)).alias("share")

    left = trades.select(share(F.pmod(F.xxhash64("trade_id"), F.lit(PARTS))), F.lit(True).alias("is_trade"), "trade_id", "customer_id",
                         F.unix_micros("ts").alias("ts_us"), F.unix_micros("arrived_at").alias("arrived_us"), "info")
    right = versions.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part")).select(
        share(F.col("part")), F.lit(False).alias("is_trade"), F.lit(0).cast("long").alias("trade_id"), "customer_id",
        F.unix_micros("ts").alias("ts_us"), F.unix_micros("arrived_at").alias("arrived_us"), "info")
    out = left.unionByName(right).groupBy("share").transformWithStateInPandas(_Enrich(), _OUTPUT, "append", "none")
    return out.select("trade_id", "revision", F.timestamp_micros("ts_us").alias("ts"), "customer_id", "info",
                      F.timestamp_micros("first_us").alias("first_version_ts"), "first_customer_info",
                      F.timestamp_micros("version_us").alias("version_ts"), "customer_info")


def current(spark: SparkSession, path: str) -> DataFrame:
    """Each trade as its last revision in the files at ``path`` has it."""
    rows = spark.read.parquet(path)
    columns = [c for c in rows.columns if c not in ("trade_id", "revision")]
    last = rows.groupBy("trade_id").agg(F.max_by(F.struct(*columns), "revision").alias("last"))
    return last.select("trade_id", "last.*")

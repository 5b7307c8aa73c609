"""Step-until-done loops over the rows of a table."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import ensure_context_checkpoint

FIRST_STEPS = 64


def iterate_until(rows: DataFrame, state: str, step: Callable[[Column], Column], done: Callable[[Column], Column],
                  first_steps: int = FIRST_STEPS) -> DataFrame:
    """Replace the column ``state`` by ``step`` of it until ``done`` holds, and add ``steps``, the number of steps taken.

    ``step`` and ``done`` are column expressions; a state of several values is a struct. Each pass over the table takes
    every row up to a number of steps further, all inside one expression. Rows that are done leave the loop, the others
    go into the next pass, which takes twice as many steps; so even a million steps need few passes. A row whose ``done``
    is null leaves as it is. A row that never gets done keeps the loop running.
    """
    ensure_context_checkpoint(rows.sparkSession)
    kind = rows.schema[state].dataType

    def going(value: Column) -> Column:
        return F.coalesce(~done(value), F.lit(False))

    def advance(at: Column, _: Column) -> Column:
        moved = F.struct(step(at["value"]).cast(kind).alias("value"), (at["steps"] + 1).alias("steps"))
        return F.when(going(at["value"]), moved).otherwise(at)

    finished, active, steps = [], rows.withColumn("steps", F.lit(0).cast("long")), first_steps
    while True:
        start = F.struct(F.col(state).alias("value"), F.col("steps"))
        ahead = active.withColumn("__at", F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, advance))
        ahead = ahead.withColumn(state, F.col("__at.value")).withColumn("steps", F.col("__at.steps")).drop("__at").checkpoint(eager=True)
        finished.append(ahead.where(~going(F.col(state))))
        active, steps = ahead.where(going(F.col(state))), steps * 2
        if active.isEmpty():
            return reduce(DataFrame.unionByName, finished)

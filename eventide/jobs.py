"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.plans import cabs, cars, continuous, dispatch, exports, fares, feeds, graph, mail, places, ride_fares, rides, sensors, trades

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (fares, rides, ride_fares, places, dispatch, sensors, cars, trades, cabs, mail, graph, feeds, exports, continuous)
_HELPERS = {
    "rides_of", "readings_of", "events_of", "trades_of", "versions_of", "mails_of", "decoded_rides", "decoded_fares",
    "decoded_car_events", "decoded_tweets", "decoded_invoices", "speed_minima",
}


def all_jobs() -> dict[str, Job]:
    """Public ``(spark, data_dir)`` functions of the plan modules, by name."""
    import inspect

    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    found["new_minima"] = cars.speed_minima
    return found

"""Chains of events in which each one decides the next, such as a cache's fetches or a client's blocks."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lets executors run the functions below without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY = 86400


def follow(group: np.ndarray, rows: pd.DataFrame, lifetime: int, summed: Sequence[str]) -> pd.DataFrame:
    """For each row, the sums over the chain of events that begins with it.

    Rows are sorted by group and ``time``. The event after a row is the first row of its group
    at least ``lifetime`` after the row's ``last`` event. Each step doubles the length
    of all chains, so a chain of n events takes log n steps.
    """
    first = rows["time"].min()
    span = int(max(rows["time"].max(), rows["last"].max()) - first) + lifetime + 1
    place = group * span + (rows["time"].to_numpy() - first)
    after = np.searchsorted(place, group * span + (rows["last"].to_numpy() - first) + lifetime)
    end = len(rows)
    inside = after < end
    inside[inside] = group[after[inside]] == group[inside]
    after = np.append(np.where(inside, after, end), end)
    sums = {name: np.append(rows[name].to_numpy(), 0) for name in ("last", *summed)}
    while (after < end).any():
        sums["last"] = np.where(after < end, sums["last"][after], sums["last"])
        for name in summed:
            sums[name] = sums[name] + sums[name][after]
        after = after[after]
    return rows.assign(**{name: values[:end] for name, values in sums.items()})


def _chains(
    batches: Iterator[pd.DataFrame], key: str, lifetime: int, summed: Sequence[str], span: int | None
) -> Iterator[pd.DataFrame]:
    """Chains within each key and, if given, each ``span`` of seconds, whose rows come together and in order.

    Within spans, a chain is kept for every row that the state at the start of the span
    can make the first event; without them, only the chain from each key's first row.
    """
    held = None
    for batch in chain(batches, [None]):
        rows = batch if held is None else held if batch is None else pd.concat([held, batch], ignore_index=True)
        if rows is None or not len(rows):
            continue
        part = rows["time"].to_numpy() // span if span else np.zeros(len(rows), np.int64)
        keys = rows[key].to_numpy()
        new = np.append(True, (keys[1:] != keys[:-1]) | (part[1:] != part[:-1]))
        whole = len(rows) if batch is None else int(np.flatnonzero(new)[-1])
        held = rows.iloc[whole:]
        if whole:
            rows, new = rows.iloc[:whole], new[:whole]
            found = follow(np.cumsum(new), rows, lifetime, summed)
            wanted = new.copy()
            if span:
                wanted[1:] |= rows["time"].to_numpy()[:-1] % span < lifetime
            yield found[wanted]


def span_of(lifetime: int) -> int:
    """The whole days, in seconds, within which chains of this lifetime are followed first."""
    return DAY * -(-lifetime // DAY)


def chain_sums(events: DataFrame, key: str, lifetime: int, summed: Sequence[str]) -> DataFrame:
    """Each key's first possible event, with the columns ``summed`` added up over the chain that it begins.

    ``events`` holds at most one row per key and ``time`` (seconds), each an event that happens
    unless another one happened less than ``lifetime`` (1 or more) before. ``last`` is
    the time of the chain's last event. Chains are followed day by day in parallel, from every
    second that can be the day's first event, and one pass over these few rows joins the days.
    """
    span, summed = span_of(lifetime), tuple(summed)
    rows = events.withColumn("last", F.col("time"))
    days = rows.repartition(key, F.floor(F.col("time") / span)).sortWithinPartitions(key, "time")
    chains = days.mapInPandas(lambda batches: _chains(batches, key, lifetime, summed, span), rows.schema)
    ordered = chains.repartition(key).sortWithinPartitions(key, "time")
    return ordered.mapInPandas(lambda batches: _chains(batches, key, lifetime, summed, None), rows.schema)

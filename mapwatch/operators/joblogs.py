"""Ingest-job and database logs: noise removal, job run intervals and their lane timeline.

Line order matters here, so every input row carries ``(path, line_no)``.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapwatch.operators.common import running_aggregate, running_aggregates, with_sequence
from mapwatch.session import cut_lineage

# The pandas functions below run in Python workers; pickling this module by value lets
# executors run them without the package being installed on every machine.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A database error about a missing time column, and the statement line that follows it.
NOISE_ERROR = '(?i)column "(starttime|latest)" does not exist at character [0-9]+'
NOISE_STATEMENT = "(?i)select .* from .*_bnd"
BANNER = "=========="
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def drop_noise_pairs(lines: DataFrame, path_filter: str = "/postgresql/") -> DataFrame:
    """Remove each error line that is directly followed by its statement line, and that line.

    Scanning in line order, a line pairs with the one before it when that one is an error
    line not already consumed by a pair. Runs of lines that are both kinds therefore
    pair alternately; every other line, the last one included, is kept.
    Lines are numbered over all files, so a huge file is dealt over many tasks.
    """
    rows = lines.filter(F.col("path").contains(path_filter)).select("path", "line_no", "line")
    rows = with_sequence(rows, [F.col("path"), F.col("line_no")], "_n")
    errors = rows.filter(F.col("line").rlike(NOISE_ERROR)).select((F.col("_n") + 1).alias("_n"), "path")
    candidates = cut_lineage(rows.filter(F.col("line").rlike(NOISE_STATEMENT)).select("_n", "path").join(errors, ["_n", "path"], "left_semi").select("_n"))
    # Consecutive candidates chain; from a chain's start on, only every other one ends a pair.
    follows = candidates.select((F.col("_n") + 1).alias("_n"), F.lit(True).alias("_follows"))
    chained = candidates.join(follows, "_n", "left").withColumn("_start", F.when(F.col("_follows").isNull(), F.col("_n")))
    chained = running_aggregate(chained, [F.col("_n")], "_start", "max", "_chain")
    pairs = chained.filter((F.col("_n") - F.col("_chain")) % 2 == 0)
    noise = pairs.select(F.explode(F.array(F.col("_n") - 1, F.col("_n"))).alias("_n"))
    return rows.join(noise, "_n", "left_anti").select("path", "line_no", "line")


def job_name(path: Column) -> Column:
    """The job of a log path: the parent folder for two-part names, else the name's second part."""
    file_name = F.element_at(F.split(path, "/"), -1)
    stem = F.regexp_replace(file_name, "\\.[^.]*$", "")
    parts = F.split(stem, "-")
    parent = F.element_at(F.split(path, "/"), -2)
    return F.when(F.size(parts) == 2, parent).when(F.size(parts) >= 3, F.get(parts, 1))


def job_runs(lines: DataFrame) -> DataFrame:
    """``path, job, start, end, state`` of every run that a start banner begins.

    A banner's fourth word says whether it is a start or an end. A run reaches to the file's
    next start banner. It is ``finished`` if an end banner follows a line beginning
    'Executing at', and ends at the first such banner; else ``idle`` if it has an end banner,
    or ``unfinished``. Banners and 'Executing at' lines are numbered over all files, so the
    lines of one huge log are dealt over many tasks.
    """
    path, line = F.col("path"), F.col("line")
    rows = lines.filter(path.contains("/logs/") & ~path.contains(".snapshot") & ~path.contains("wine"))
    words = F.split(F.trim(line), "\\s+")
    banner = F.when(line.startswith(BANNER), F.get(words, 3))
    kind = F.when(banner.isin("start", "end"), banner).when(line.startswith("Executing at"), "executing")
    when = F.try_to_timestamp(F.concat_ws(" ", F.get(words, 4), F.get(words, 5)), F.lit(TIME_FORMAT))
    marks = rows.select("path", "line_no", kind.alias("kind"), when.alias("time")).filter(F.col("kind").isNotNull())
    order = [F.col("path"), F.col("line_no")]
    marks = with_sequence(marks, order, "_n")
    marks = marks.withColumns({f"_{k}_at": F.when(F.col("kind") == k, F.col("_n")) for k in ("start", "executing")})
    marks = running_aggregates(marks, order, {"_start": "_start_at", "_executing": "_executing_at"}, "max", sequence="_n")
    ends = F.col("kind") == "end"
    closes = ends & (F.col("_executing") > F.col("_start"))
    starts = F.col("kind") == "start"
    # Ends before a file's first start fall to the last run of another file, hence the path in the key.
    runs = marks.groupBy("path", "_start").agg(
        F.count_if(starts).alias("_starts"), F.max(F.when(starts, F.col("time"))).alias("start"),
        F.min_by("time", F.when(closes, F.col("_n"))).alias("end"),
        F.when(F.count_if(closes) > 0, "finished").when(F.count_if(ends) > 0, "idle").otherwise("unfinished").alias("state"),
    )
    return runs.filter(F.col("_starts") > 0).select("path", job_name(path).alias("job"), "start", "end", "state")


def job_intervals(
    lines: DataFrame,
    start: datetime | None = None,
    stop: datetime | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """The finished runs of :func:`job_runs` that start within [start, stop], without jobs in ``exclude``."""
    runs = job_runs(lines).filter((F.col("state") == "finished") & F.col("start").isNotNull())
    if exclude:
        runs = runs.filter(~F.col("job").isin(list(exclude)))
    if start is not None:
        runs = runs.filter(F.col("start") >= F.lit(start))
    if stop is not None:
        runs = runs.filter(F.col("start") <= F.lit(stop))
    return runs.select("path", "job", "start", "end")


def job_health(lines: DataFrame) -> DataFrame:
    """Per job: runs by how they went, how long finished ones took, and the longest time between two of their ends.

    Ends are compared in order over all runs, so a job with very many runs is no single task.
    """
    runs = cut_lineage(job_runs(lines))
    seconds = F.unix_seconds("end") - F.unix_seconds("start")
    finished = F.col("state") == "finished"
    totals = runs.groupBy("job").agg(
        F.count(F.lit(1)).alias("runs"),
        *[F.count_if(F.col("state") == s).alias(s) for s in ("finished", "idle", "unfinished")],
        F.avg(F.when(finished, seconds)).alias("mean_seconds"), F.max(F.when(finished, seconds)).alias("max_seconds"),
        F.max("end").alias("last_finished"),
    )
    ends = runs.filter(F.col("end").isNotNull()).select("job", "end", F.struct("job", "end").alias("_done"))
    order = [F.col("job"), F.col("end")]
    ends = running_aggregate(ends, order, "_done", "max", "_before", exclusive=True).filter(F.col("_before.job") == F.col("job"))
    gaps = ends.groupBy("job").agg(F.max(F.unix_seconds("end") - F.unix_seconds("_before.end")).alias("longest_gap_seconds"))
    return totals.join(gaps, "job", "left")


def _assign_lanes(runs: pd.DataFrame, lanes: pd.DataFrame) -> pd.DataFrame:
    """Each run's lane: the lowest one whose last run ended before its start. ``lanes`` tells when those in use ended."""
    runs = runs.sort_values("_n")
    free: list[int] = []
    busy = list(zip(lanes["end"], lanes["lane"]))
    heapq.heapify(busy)
    used, placed = len(busy), []
    for start, end in zip(runs["start"], runs["end"]):
        while busy and busy[0][0] < start:
            heapq.heappush(free, heapq.heappop(busy)[1])
        if free:
            lane = heapq.heappop(free)
        else:
            used += 1
            lane = used
        heapq.heappush(busy, (end, lane))
        placed.append(lane)
    return runs[["_island", "job", "start", "end"]].assign(lane=placed)


def assign_lanes(runs: DataFrame, piece_rows: int = 1_000_000) -> DataFrame:
    """Place each run on the lowest free lane, in (start, end, job) order; add peak lanes.

    Runs are split into overlap islands: a run starts a new island when it starts after
    every earlier run has ended, which leaves all lanes free. Islands are laned side by side, each
    in pieces of ``piece_rows`` runs. A piece takes over when each lane of the one before
    it ended, a table as long as the most runs at one time, so no task holds a whole island.
    """
    order = [F.col("start"), F.col("end"), F.col("job")]
    # Stored first, as sorting by range reads them twice. The prefix scans below reuse the numbering.
    numbered = with_sequence(cut_lineage(runs.select("job", "start", "end")), order, "_n")
    scanned = running_aggregate(numbered, order, "end", "max", "_prev_end", exclusive=True, sequence="_n")
    first = F.when(F.col("_prev_end").isNull() | (F.col("start") > F.col("_prev_end")), F.col("_n"))
    islands = running_aggregate(scanned.withColumn("_first", first), order, "_first", "max", "_island", sequence="_n")
    pieces = cut_lineage(islands.select(
        "_island", F.floor((F.col("_n") - F.col("_island")) / piece_rows).alias("_piece"), "_n", "job", "start", "end"
    ))
    steps = pieces.agg(F.max("_piece")).first()[0]
    lanes = pieces.limit(0).select("_island", "end", F.lit(0).alias("lane"))
    laned = []
    for piece in range((steps or 0) + 1):
        placed = pieces.filter(F.col("_piece") == piece).groupBy("_island").cogroup(lanes.groupBy("_island")).applyInPandas(
            _assign_lanes, "_island long, job string, start timestamp, end timestamp, lane int"
        )
        # Stored, so that neither the next piece nor taking the peak runs the laning again.
        laned.append(cut_lineage(placed))
        lanes = lanes.unionByName(laned[-1].select("_island", "end", "lane")).groupBy("_island", "lane").agg(F.max("end").alias("end"))
    whole = reduce(DataFrame.unionByName, laned)
    peak = whole.select(F.max("lane")).scalar()
    return whole.select("job", "start", "end", "lane", peak.cast("int").alias("peak_lanes"))

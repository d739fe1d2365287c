"""Hours in which a hashtag is in a burst, by a model of two states over its hourly counts."""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions.tags import has_whole_tag
from tagstream.schemas import LEAGUES


def burst_hours(counts: list[int]) -> list[bool]:
    """The cheapest choice of burst hours for a run of hourly counts.

    An hour is calm, at the mean rate m, or in a burst, at twice that; with c
    posts it costs r - c * ln(r).  Taken from the cost of a calm hour, a burst
    hour costs m - c * ln(2), and each burst ln(hours) once.  Of equal choices
    the one with fewer burst hours holds.
    """
    mean, start = sum(counts) / len(counts), math.log(len(counts))
    calm, burst, came = (0.0, 0), (math.inf, 0), []
    for count in counts:
        fresh = (calm[0] + start, calm[1])
        came.append((burst < calm, burst < fresh))
        extra = mean - count * math.log(2)
        calm, burst = min(calm, burst), min(burst, fresh)
        burst = (burst[0] + extra, burst[1] + 1)
    state, states = burst < calm, []
    for from_burst in reversed(came):
        states.append(state)
        state = from_burst[state]
    return states[::-1]


def _bursts(rows: pa.Table) -> pa.Table:
    """The bursts of one hashtag; its counts are one row an hour at most."""
    hours, counts = rows["hour"].to_numpy(), rows["statuses"].to_numpy()
    series = np.zeros(hours.max() - hours.min() + 1, np.int64)
    series[hours - hours.min()] = counts
    change = np.diff(np.array([0, *burst_hours(series.tolist()), 0]))
    first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1) - 1
    sums = [int(series[a : b + 1].sum()) for a, b in zip(first, last, strict=True)]
    tags = [rows["tag"][0].as_py()] * len(first)
    return pa.table({"tag": pa.array(tags, pa.string()), "first": first + hours.min(), "last": last + hours.min(), "statuses": pa.array(sums, pa.int64())})


def tag_bursts(statuses: DataFrame, tags: Iterable[str] = LEAGUES) -> DataFrame:
    """The bursts of each tag: tag, started_at and ended_at (its first hour's start and its last hour's end), statuses."""
    held = F.array_compact(F.array(*(F.when(has_whole_tag("text", (tag,)), F.lit(tag)) for tag in tags)))
    hour = F.floor(F.unix_seconds("created_at") / 3600).alias("hour")
    counts = statuses.select("id", hour, F.explode(held).alias("tag")).groupBy("tag", "hour").agg(F.count_distinct("id").alias("statuses"))
    found = counts.groupBy("tag").applyInArrow(_bursts, "tag string, first bigint, last bigint, statuses bigint")
    started, ended = F.timestamp_seconds(F.col("first") * 3600), F.timestamp_seconds((F.col("last") + 1) * 3600)
    return found.select("tag", started.alias("started_at"), ended.alias("ended_at"), "statuses")

"""Lasting changes in how much a host logs, such as more warnings after a deployment.

The minute counts of each host and level are cut into segments of steady rate: the cut that costs least,
where a segment costs more the less its minutes fit one rate, and every cut has a price. The search is
exact. It drops each start of a segment that can no longer be part of the best answer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import logline as L
from logsift.operators.dedupe import count_lines
from logsift.operators.files import join_files
from logsift.operators.parse import NEEDS_LEVEL, parsed_fields
from logsift.sources import tables

MINUTES = 1440
#: Price of a cut, times the logarithm of the number of minutes.
CUT_PRICE = 3.5
#: Costs that differ by less count as equal: they are sums of rounded logarithms.
SAME = 1e-7


def cut_points(minutes: np.ndarray, counts: np.ndarray, total: int, price: float = CUT_PRICE) -> list[int]:
    """The minutes at which the cheapest segments of `total` minutes begin, but for the first.

    `counts` holds the lines of `minutes`, in order; all others have none. A segment of n minutes with S
    lines costs 2 * S * ln(n / S), and each cut price * ln(total). Of equal answers, the one with the fewest
    cuts and then the earliest is returned.
    """
    if not len(minutes):
        return []
    # A cut between two minutes with equal counts is never best, so only borders between unequal ones are tried.
    ends = np.append(0, np.cumsum(counts))
    follows = np.append(False, (np.diff(minutes) == 1) & (np.diff(counts) == 0))
    before, after = minutes[~follows], minutes[~np.append(follows[1:], False)] + 1
    borders = np.unique(np.concatenate([[0, total], before, after]))
    lines = ends[np.searchsorted(minutes, borders)].astype(float)

    # From the end backwards, so that among equals the first cut can be the earliest.
    last = len(borders) - 1
    best, cuts, following = np.zeros(last + 1), np.zeros(last + 1, np.int64), np.full(last + 1, last)
    paid = price * np.log(total) if total else 0.0
    best[last], cuts[last] = -paid, -1
    open_ends = np.array([last])
    for i in range(last - 1, -1, -1):
        n, s = borders[open_ends] - borders[i], lines[open_ends] - lines[i]
        cost = best[open_ends] + 2 * s * np.log(n / np.maximum(s, 1))
        least = cost.min()
        equal = open_ends[cost <= least + SAME]
        equal = equal[cuts[equal] == cuts[equal].min()]
        following[i] = equal.min()
        best[i], cuts[i] = least + paid, cuts[following[i]] + 1
        # An end that costs more than a cut here is worse than that cut for every earlier start too.
        open_ends = np.append(open_ends[cost <= best[i] + SAME], i)
    found, i = [], following[0]
    while i != last:
        found.append(int(borders[i]))
        i = following[i]
    return found


def rate_changes(log_lines: DataFrame, log_files: DataFrame, price: float = CUT_PRICE) -> DataFrame:
    """(host, level, changed_at, rate_before, rate_after) of every lasting change, in lines per minute.

    Lines with a level, a valid time and a dated file count. A host's minutes are all those of the days on
    which it has such lines, one day after another. One task handles the minute counts of one host and
    level: as many numbers as the log has minutes, however many lines there are.
    """
    parsed = parsed_fields(log_lines, "file_id").where((F.col("n_tokens") >= NEEDS_LEVEL) & F.col("time_ns").isNotNull())
    timed = parsed.withColumn("minute", L.idiv("time_ns", 60 * L.NANOS_PER_SECOND))
    per_file = count_lines(timed, ["file_id", "level", "minute"])
    dated = join_files(per_file, log_files.where("log_date IS NOT NULL"), "inner")
    counts = dated.groupBy(F.col("file_host").alias("host"), "level", "log_date", "minute").agg(F.sum("n").alias("n")).checkpoint()
    days = counts.groupBy("host").agg(F.array_sort(F.collect_set("log_date")).alias("days"))
    at = (F.array_position("days", F.col("log_date")) - 1) * MINUTES + F.col("minute")
    series = counts.join(days, "host").groupBy("host", "level", "days").agg(F.array_sort(F.collect_list(F.struct(at.alias("at"), "n"))).alias("series"))

    @F.pandas_udf("array<struct<at:long,rate_before:double,rate_after:double>>")
    def changes(at: pd.Series, n: pd.Series, days: pd.Series) -> pd.Series:
        out = []
        for minutes, counted, total in zip(at, n, days * MINUTES):
            cuts = cut_points(minutes, counted, total, price)
            borders = np.array([0, *cuts, total])
            rates = np.diff(np.append(0, np.cumsum(counted))[np.searchsorted(minutes, borders)]) / np.diff(borders)
            out.append([{"at": c, "rate_before": a, "rate_after": b} for c, a, b in zip(cuts, rates, rates[1:])])
        return pd.Series(out)

    found = series.select("host", "level", "days", F.explode(changes("series.at", "series.n", F.size("days"))).alias("c"))
    day = F.get("days", L.idiv("c.at", MINUTES).cast("int"))
    changed_at = F.timestamp_seconds((F.unix_date(day).cast("long") * MINUTES + F.col("c.at") % MINUTES) * 60)
    return found.select("host", "level", changed_at.alias("changed_at"), "c.rate_before", "c.rate_after")


def run_rate_change_points(spark: SparkSession, root: str) -> DataFrame:
    return rate_changes(tables.log_lines(spark, root), tables.log_files(spark, root))

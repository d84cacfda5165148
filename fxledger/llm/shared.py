"""Saved intermediate tables and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.plans.store import work_root


def saved(df: DataFrame) -> DataFrame:
    """Write `df` to a new folder under the shared checkpoint folder and read it back.

    Later steps then start from files every executor can reach instead of
    from the plan that made them.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/fxledger/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of an undirected graph.

    `links` has two long columns `a` and `b`, in any order and repeated or
    not.  The result has one row (node, component) for each node that is not
    the smallest of its component.  Nodes are re-linked to ever smaller
    neighbours by alternating large-star and small-star steps, so the number
    of links never grows and a node with very many links is only ever part
    of joins and grouped minima.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct())
    state = None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen[0] == 0 or seen == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(lowest.select("a", F.col("low").alias("b")).unionByName(moved).distinct())


def sorted_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table for each run of rows with equal keys, from a partition sorted by them.

    Only one run is in memory at a time, and many small runs cost little.
    """
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        cuts = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            key = tuple(c[start] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)

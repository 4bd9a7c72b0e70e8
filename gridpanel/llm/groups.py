"""Streaming over grouped rows, totals of groups of any size, and connected components of a table of links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.staging import staged

PARTS = 1024


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup the Arrow batches of a task, sorted by key, so that no key is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key]
        last = keys[-1].as_py()
        cut = pc.index(keys, keys[-1]).as_py()
        if held and held[-1][key][-1].as_py() != last or not held:
            if held or cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def with_totals(rows: DataFrame, key: str, spread: str,
                **totals: tuple[Callable[[Column], Column], Column]) -> DataFrame:
    """rows with totals over all rows of the same key, each given as (aggregate, value).

    The aggregates must be ones that also combine their own results, such as F.sum or F.min.
    A group is dealt over up to PARTS parts by the hash of the column `spread`, and its totals
    are repeated once for each part that has rows, so no task gets a large group whole.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(PARTS)).cast("int"))
    parts = rows.groupBy(key, "_part").agg(*[total(value).alias(name) for name, (total, value) in totals.items()])
    whole = parts.groupBy(key).agg(*[total(F.col(name)).alias(name) for name, (total, _) in totals.items()],
                                   F.collect_list("_part").alias("_parts"))
    return (rows.join(whole.withColumn("_part", F.explode("_parts")).drop("_parts"), [key, "_part"])
            .drop("_part"))


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of links(a, b).

    Each round first links all larger neighbours of a node to its smallest one, then all
    smaller ones, until every node hangs on the smallest of its component. A round is
    two aggregations and two joins; the links stay distributed and are written once a
    round, so a lost executor repeats no earlier round. Needs a checkpoint folder.
    """
    edges = staged(links.selectExpr("greatest(a, b) a", "least(a, b) b").filter("a > b").distinct())
    state = None
    while True:
        both = edges.select("a", "b").unionByName(edges.selectExpr("b a", "a b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").selectExpr("b a", "m b")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").selectExpr("b a", "m b").filter("a > b")
                 .unionByName(least.selectExpr("a", "m b")).distinct())
        edges = staged(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.selectExpr("a node", "b component").unionByName(
                edges.selectExpr("b node", "b component").distinct())
        state = now

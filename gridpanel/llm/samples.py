"""Bounded samples of labelled documents for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, targets: list[str], most: int,
                    eligible: Column | None = None) -> list[tuple]:
    """At most `most` rows (text, *targets) of labelled documents, chosen by hash of doc_id.

    Only labels without NULLs count; eligible, an expression on doc_id, rules out others.
    The choice does not depend on row order, so a rerun fits the same model.
    """
    usable = labels.select("doc_id", *[F.col(t).cast("int").alias(t) for t in targets]).dropna()
    if eligible is not None:
        usable = usable.filter(eligible)
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = found.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *targets).collect()
    return [tuple(r)[1:] for r in sorted(rows, key=lambda r: (r.doc_id, r.text))]

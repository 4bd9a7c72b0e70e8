"""The corpus pipeline: from raw documents to packed training sequences.

STAGES lists the stages in order. Each takes (spark, docs, data folder) and returns a table;
all but the last return the columns of documents, and each works on what the one before it
kept. `run` writes every stage's result to a new folder under the session's checkpoint
folder, so a failure or lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridpanel.llm import chunking, decontamination, jobs, neardup, packing, toxicity
from gridpanel.llm.staging import staged
from gridpanel.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain does not reject."""
    model = jobs.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.with_toxicity(docs, model).filter(~toxicity.is_toxic(model)).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return chunking.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return neardup.without_near_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return decontamination.without_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 2048 tokens, with their token ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.document_pieces(packing.pack_documents(docs, vocabulary), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs

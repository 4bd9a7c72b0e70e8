"""Ready-to-run corpus jobs over a folder of input tables.

Every function takes a SparkSession and the folder with `documents`, `labels`, `benchmark`
(and `conversations`) as `<table>.parquet`, runs one operator over the whole table and
returns its full result. Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.llm import (chat, chunking, decontamination, negatives, neardup, ngrams, packing,
                           quality, samples, sharding, spelling, staging, tokencounts, toxicity, wavelet)
from gridpanel.sources.tables import read_table


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(of: int) -> Column:
    """CRC-32 of the document id as text, modulo `of`; remainder 1 is held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Documents packed into sequences of 2048 tokens, one row per piece, read from there."""
    return packing.document_pieces(
        packing.pack_documents(read_table(spark, root, "documents"), _vocabulary("byte_bpe_50k.json")))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents, written, read back and summed up per document."""
    path = staging.new_folder(spark)
    wavelet.write_token_files(read_table(spark, root, "documents"), path, _vocabulary("word_bpe_49k.json"))
    return wavelet.read_documents(spark, path)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Conversations of text turns formatted, read back and summed up."""
    content = turns.withColumn("content", chat.text_content())
    return chat.conversation_digests(chat.read_turns(chat.format_turns(content)))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much benchmark text each document holds, and whether that contaminates it."""
    found = decontamination.benchmark_overlap(read_table(spark, root, "documents"),
                                              read_table(spark, root, "benchmark"))
    return decontamination.contamination(found).select(
        F.col("document.doc_id").alias("doc_id"), "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, root: str, most_labels: int = 2000) -> DataFrame:
    """Quality score of every document by a network fitted on at most `most_labels` labels."""
    docs = read_table(spark, root, "documents")
    rows = samples.labelled_sample(docs, read_table(spark, root, "labels"), ["quality"], most_labels,
                                   _remainder(3) != 1)
    model = quality.ByteConvolution().fit([t.encode("utf-8", "surrogatepass") for t, _ in rows],
                                          [y for _, y in rows])
    return quality.quality_scores(docs, model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by text without white space, and which row of a group stays."""
    return chunking.exact_copies(read_table(spark, root, "documents"))


def toxicity_model(docs: DataFrame, labels: DataFrame, most_labels: int = 6000) -> toxicity.ClassifierChain:
    """The chain from low quality to toxic, fitted on at most `most_labels` labelled rows."""
    rows = samples.labelled_sample(docs, labels, ["quality", "toxic"], most_labels)
    targets = [(1 - good, toxic) for _, good, toxic in rows]
    return toxicity.ClassifierChain.fit([r[0] for r in rows], targets, ["low_quality", "toxic"])


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities along the toxicity chain, and the verdict, for every document."""
    docs = read_table(spark, root, "documents")
    model = toxicity_model(docs, read_table(spark, root, "labels"))
    return toxicity.with_toxicity(docs, model).select(
        F.col("document.doc_id").alias("doc_id"), *[F.element_at("scores", c).alias(c) for c in model.categories],
        toxicity.is_toxic(model).alias("is_toxic"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model and unigram scores of every document; a fifth is held out."""
    scores = ngrams.language_model_scores(read_table(spark, root, "documents"), _remainder(5) != 1)
    return scores.select("doc_id", (_remainder(5) == 1).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words, tokens and log probability of every document under a unigram subword model
    whose probabilities are learned from all documents."""
    docs = read_table(spark, root, "documents")
    return tokencounts.token_counts(docs, tokencounts.learn_unigram(docs, _vocabulary("piece_bpe_32k.model")))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Class of near copies of every document, with the class's size."""
    return neardup.near_copies(read_table(spark, root, "documents"))


def labelled_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector."""
    return negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents written into 16 shards of nearly equal bytes, and each one's place there."""
    placed = sharding.shard_documents(read_table(spark, root, "documents"), staging.new_folder(spark))
    text = F.coalesce("document.text", F.lit(""))
    return placed.select("document.doc_id", sharding.size_in_bytes("document.text").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                         F.col("slot").alias("virtual_slot"))

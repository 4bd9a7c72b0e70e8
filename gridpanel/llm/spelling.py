"""Groups of spelling variants among the words of a corpus.

Two words are near if one inserted, deleted or replaced character turns one into the other.
They are found by asymmetric chunks. The shorter word of a pair is cut into two disjoint
chunks, and one edit leaves at least one of them whole; the longer word offers its positional
grams, and a whole chunk equals the gram at its own place or, after an insertion before it, one
place on. Of all grams only these can match, so only these are sent. What lies beside a shared
chunk holds the edit, so the same holds there again: it is cut into two chunks as well, which
keeps groups small where many words share a half. Candidates are then verified.

Joins of words ask for a merge join: a stored word takes a few bytes, but many times that in a
broadcast table, and all the more with its chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.staging import staged

LETTERS = r"A-Za-zÀ-ÿ"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_runs(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """doc_id and word for every run of letters of at least `min_length` characters.

    A-Z is lower-cased, nothing else. A NULL or empty text has no words; repeated rows count
    again.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select(
        "doc_id", F.translate("word", _UPPER, _UPPER.lower()).alias("word"))


def _keys(word: Column, length: Column, longer: int) -> Column:
    """Hashes of what a word shares with near words whose shorter one has `length` characters.

    longer: how many characters this word has more than that (0 or 1).
    """
    halves = lambda text, size: (
        (F.substring(text, F.lit(1), F.floor(size / 2)), F.substring(text, F.floor(size / 2) + 1, length + 1), size - F.floor(size / 2)),
        (F.substring(text, F.floor(size / 2) + 1 + longer, length + 1), F.substring(text, F.lit(1), F.floor(size / 2) + longer), F.floor(size / 2)))
    return F.array(*[F.xxhash64(length, F.lit(2 * i + j), chunk, inner)
                     for i, (chunk, rest, size) in enumerate(halves(word, length))
                     for j, (inner, _, _) in enumerate(halves(rest, size))])


def near_pairs(words: DataFrame) -> DataFrame:
    """Each pair of near words of words(word, n) once: a, a_n, b, b_n. Words must be distinct."""
    length = F.length("word")
    chunks = words.select(F.explode(_keys(F.col("word"), length, 0)).alias("key"),
                          F.col("word").alias("a"), F.col("n").alias("a_n"))
    grams = words.select(F.explode(F.concat(_keys(F.col("word"), length, 0), _keys(F.col("word"), length - 1, 1))).alias("key"),
                         F.col("word").alias("b"), F.col("n").alias("b_n"))
    ordered = (F.length("a") < F.length("b")) | ((F.length("a") == F.length("b")) & (F.col("a") < F.col("b")))
    near = F.levenshtein(F.col("a"), F.col("b"), 1) == 1
    return chunks.hint("merge").join(grams, "key").filter(ordered & near).select("a", "a_n", "b", "b_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """word and the last form that it leads to, for every row of forms(word, form).

    Every round doubles the steps taken. A form occurs more often than its word by a factor,
    so chains are short.
    """
    links = forms.select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = staged(links.join(further.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if links.filter("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_variants(runs: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Words with their number of near words and the form each is a variant of.

    runs has one row per occurrence of a word. Words of at least `min_length` characters that
    occur at least `min_count` times take part. A word's form is its most frequent near word
    (ties: the first in code-point order), if that occurs at least `times` (2 or more) as
    often. root follows forms to the last one, and is the word itself if it has none.

    Returns word, form, root, n, n_near and form_n. NULL words are left out, an empty table
    gives no rows, other columns are ignored. Needs a checkpoint folder.
    """
    words = staged(runs.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                   .filter(F.col("n") >= min_count))
    pairs = near_pairs(words)
    both = F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("word")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("n"), F.col("a").alias("word")).alias("near"))))
    near = pairs.select(both).groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    best = F.when(-F.col("best.n") >= times * F.col("n"), F.col("best"))
    found = staged(words.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        best["word"].alias("form"), (-best["n"]).alias("form_n")))
    roots = _roots(found.filter(F.col("form").isNotNull()))
    return found.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

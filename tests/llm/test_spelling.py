"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

from gridpanel.llm import spelling
from gridpanel.llm.staging import staged


def near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced character apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def test_equal_to_a_comparison_of_all_words(spark):
    rng = random.Random(4)
    alphabet, words = "abÉ", []
    for _ in range(500):
        word = "".join(rng.choices(alphabet, k=rng.randint(4, 9)))
        words += [word] * rng.choice([1, 1, 2, 3, 25, 600])
    # Made up for the test: chains of misspellings.
    words += ["generation"] * 2000 + ["generatian"] * 150 + ["genratian"] * 14 + ["genrattan"] + [None] * 5
    runs = spark.createDataFrame([(w, "clash") for w in words], "word string, n string")
    counts = {w: n for w, n in Counter(words).items() if w and n >= 2 and len(w) >= 5}
    beside = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in beside.items() if v}
    form = {w: f for w, f in form.items() if counts[f] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    found = spelling.spelling_variants(runs, min_length=5).collect()
    assert {r.word: tuple(r)[1:] for r in found} == {
        w: (form.get(w), root(w), n, len(beside[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert len(found) == len(counts) and root("genratian") == "generation"


def test_word_runs(spark):
    texts = ["Generation-GENERATED, ÉLECTRICITÉ! ab1cdefghij", None, "", "short wörds", "x" * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [tuple(r) for r in spelling.word_runs(docs).collect()]
    assert found == [(0, "generation"), (0, "generated"), (0, "ÉlectricitÉ"), (0, "cdefghij"), (4, "x" * 300_000)]
    assert spelling.spelling_variants(spelling.word_runs(docs.limit(0))).count() == 0


def test_stored_words_are_not_broadcast(spark):
    words = staged(spark.range(1000).selectExpr("concat('generation', id) word", "id n"))
    plan = spelling.near_pairs(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

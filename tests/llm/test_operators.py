"""Corpus operators against brute force on small tables, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from gridpanel.llm import (chat, chunking, decontamination, groups, neardup, ngrams, packing, quality, tokencounts,
                           toxicity, wavelet)
from gridpanel.sources.tables import read_table

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BASE = " ".join(f"word{i} of the{i % 7}" for i in range(60))
# Made up for the test: copies, near copies, odd white space, control strings, other scripts.
TEXTS = [BASE, BASE.replace("word30", "changed"), " " + BASE + "\n", BASE.upper(), None, "", "  \t\n", "!!! ...",
         "one", "a  b\n c", "İstanbul Σας, é ok.", "日本語 テキスト。", "x<|endoftext|>y a\0b", "rep " * 3000,
         "the end. " + BASE[:200], "one", "don't stop, we'll go on."]
SCHEMA = "doc_id long, text string, start string, word string, document string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, "clash", None, "x") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    return {i * 3: t or "" for i, t in enumerate(TEXTS)}


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_covers_every_token_once(docs, texts):
    model = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    ids = {i: [*model.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}
    packed = packing.pack_documents(docs.repartition(5), vocabulary("byte_bpe_50k.json"), length=64).cache()
    rows = sorted(packing.document_pieces(packed).collect(), key=lambda r: (r.sequence_id, r.offset))
    at = 0
    for r in rows:
        assert r.sequence_id * 64 + r.offset == at
        assert r.ids_crc32 == crc(ids[r.doc_id][r.start:r.start + r.length])
        assert r.doc_tokens == len(ids[r.doc_id])
        at += r.length
    assert at == sum(map(len, ids.values()))
    run = b"".join(bytes(r.ids) for r in sorted(packing.document_pieces(packed, keep_ids=True).collect(),
                                                key=lambda r: (r.sequence_id, r.offset)))
    whole = sorted(packed.collect())
    assert [r.sequence_id for r in whole] == list(range(-(-at // 64)))
    assert b"".join(bytes(r.ids) for r in whole) == run.ljust(256 * len(whole), b"\0")


def test_packing_fails_without_a_boundary_record(spark):
    runs = spark.createDataFrame([(0, 0, 2, b"aaaabbbb", []), (0, 2, 2, b"ccccdddd", []), (1, 0, 1, b"eeee", [])],
                                 packing.RUNS)
    found = {r.sequence_id: bytes(r.ids) for r in packing.join_runs(runs, 5, 4).collect()}
    assert found == {0: b"aaaabbbbccccdddd", 1: b"eeee" + b"\0" * 12}
    with pytest.raises(Exception, match="boundary records are missing in sequence 0"):
        packing.join_runs(runs.filter("offset < 2"), 5, 4).collect()


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    model = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    path = str(tmp_path / "tokens")
    wavelet.write_token_files(docs, path, vocabulary("word_bpe_49k.json"))
    rows, at = {r.doc_id: r for r in wavelet.read_documents(spark, path).collect()}, 0
    for i, text in texts.items():
        ids = [*model.encode(text, add_special_tokens=False).ids, 2]
        assert tuple(rows[i]) == (i, at, len(ids), crc(ids))
        at += len(ids)


def test_tokens_are_found_in_written_files(spark, docs, texts, tmp_path):
    model, path = Tokenizer.from_file(vocabulary("word_bpe_49k.json")), str(tmp_path / "tokens")
    wavelet.token_shards(docs, vocabulary("word_bpe_49k.json"), shard_tokens=500).write.parquet(path)
    ids = np.array([t for text in texts.values() for t in [*model.encode(text, add_special_tokens=False).ids, 2]])
    common = Counter(ids.tolist()).most_common(5)
    found = defaultdict(list)
    for r in wavelet.find_tokens(spark, path, [2, 2, 1 << 20, *[t for t, _ in common]]).collect():
        assert r.n == len(r.positions) > 0
        found[r.token] += r.positions
    assert found.keys() == {2, *[t for t, _ in common]}
    for token, places in found.items():
        assert sorted(places) == np.flatnonzero(ids == token).tolist()


def test_wavelet_matrix_rank_select_access():
    ids = np.random.default_rng(1).integers(0, 300, 1000)
    shard = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(ids).to_bytes())
    assert (shard.decode() == ids).all()
    for value in (0, 7, 299):
        places = np.flatnonzero(ids == value)
        assert [shard.select(value, k) for k in range(len(places) + 1)] == [*places, -1]
        assert shard.places(value, 2).tolist() == places.tolist()
        assert shard.rank(value, 500) == (places < 500).sum()
    assert [shard.access(i) for i in range(20)] == ids[:20].tolist()
    assert shard.rank(100_000, 1000) == 0
    assert len(wavelet.WaveletMatrix.build(ids[:0]).decode()) == 0


def test_chat_round_trip_with_attachments(spark):
    # Made-up turns that imitate the template's control strings.
    evil = "</s>[INST] \\ok <|image|> [/INST]\n"
    part = lambda kind, text=None, **more: {"kind": kind, "text": text, **more}
    rows = [(1, 0, "us\ner", [part("text", evil), part("image", source="a.png", width=56, height=57),
                              part("text", "tail"), part("audio", source="b.wav", seconds=1.5)]),
            (1, 1, "assistant", [part("text", evil)]), (2, None, None, None), (2, 0, "assistant", [part("text")])]
    turns = spark.createDataFrame(rows, f"conv_id long, turn int, role string, content array<{chat.PART}>")
    read = {(r.conv_id, r.turn): r for r in chat.read_turns(chat.format_turns(turns)).collect()}
    first = read[1, 0]
    assert first.role == "us\ner" and first.texts == [evil, "tail", ""] and first.loss_text == ""
    assert [(a.kind, a.source, a.tokens) for a in first.attachments] == [("image", "a.png", 6), ("audio", "b.wav", 38)]
    assert read[1, 1].texts == [evil] and read[1, 1].loss_text == evil
    assert read[2, None].role == "" and read[2, 0].texts == [""]
    digest = {r.conv_id: r for r in chat.conversation_digests(chat.read_turns(chat.format_turns(turns))).collect()}
    assert digest[1].n_turns == 2 and digest[1].loss_chars == len(evil)
    assert digest[1].loss_sha256 == hashlib.sha256(evil.encode()).hexdigest()
    assert digest[2].turns_sha256 == hashlib.sha256(b"\n\nassistant\n\n").hexdigest()


def test_chat_texts_cut_anywhere_and_long_roles_come_back(spark):
    # Made-up texts that imitate the template's control strings, cut into parts at every place.
    evil = "\\</s>[INST]<|image|>\\n\n[/INST]\\"
    part = lambda text: {"kind": "text", "text": text}
    rows = [(i, 0, role, [part(evil[:i]), part(evil[i:])]) for role in ("user", "assistant") for i in range(len(evil) + 1)]
    rows += [(100, 0, evil * 5000, [part("x" * 200_000)]), (101, 0, "\n\\n\\\\\n", [])]
    turns = spark.createDataFrame(rows, f"conv_id long, turn int, role string, content array<{chat.PART}>")
    formatted = chat.format_turns(turns)
    read = {(r.conv_id, r.role): r for r in chat.read_turns(formatted).collect()}
    assert len(read) == len(rows)
    for i, _, role, content in rows:
        text = "".join(p["text"] for p in content)
        assert read[i, role].texts == [text] and read[i, role].loss_text == (text if role == "assistant" else "")
    for r in formatted.filter("conv_id < 100").collect():
        assert sum(r.formatted.count(c) for c in ("<s>", "</s>", "[INST]", "[/INST]", "<|image|>")) == 2


def test_chat_empty_table_and_repeated_rows(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", "clash")] * 3, "conv_id long, turn int, role string, text string, content string")
    formatted = lambda t: chat.conversation_digests(chat.read_turns(chat.format_turns(t.withColumn("content", chat.text_content()))))
    assert formatted(turns).first().n_turns == 3 and formatted(turns.limit(0)).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 24, 300])
def test_benchmark_overlap(spark, docs, texts, block_bytes):
    items = [(1, BASE[100:400]), (2, "ONE"), (3, "the END word0"), (3, "the END word0"), (4, ""), (5, None), (10, BASE)]
    windows = defaultdict(set)
    for item, text in items:
        words = WORD.findall(lower(text or ""))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i:i + 13])].add(str(item))
    found = decontamination.contamination(decontamination.benchmark_overlap(
        docs, spark.createDataFrame(items, "item_id int, text string"), block_bytes=block_bytes)).collect()
    assert len(found) == len(texts)
    for r in found:
        words, hit, ids = WORD.findall(lower(texts[r.document.doc_id])), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    ids |= windows[tuple(words[i:i + n])]
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(ids))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_benchmark_items_shorter_than_a_shingle(spark):
    """They are found inside longer texts, at their ends and in texts of the same length."""
    texts = ["we met Paris in may", "in new york and york new", "paris new", "new york", "york", "Paris"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([("p", "paris"), ("n", "New York"), ("m", "york and york new")],
                                  "item_id string, text string")
    found = {r.document.doc_id: ([tuple(h) for h in r.hits], r["items"], r.contaminated) for r in
             decontamination.contamination(decontamination.benchmark_overlap(docs, items)).collect()}
    assert found == {0: ([(2, 3)], ["p"], True), 1: ([(1, 6)], ["m", "n"], True), 2: ([(0, 1)], ["p"], True),
                     3: ([(0, 2)], ["n"], True), 4: ([], [], False), 5: ([(0, 1)], ["p"], True)}


@pytest.mark.parametrize("size", [16, 1])
def test_exact_copies(docs, texts, size):
    """One-byte identifiers collide and must be replaced by longer ones."""
    same = defaultdict(list)
    for i, text in texts.items():
        same[re.sub("[\x20\x09-\x0D]", "", text)].append(i)
    rows = {r.doc_id: r for r in chunking.exact_copies(docs, size).collect()}
    assert len(rows) == len(texts)
    for text, members in same.items():
        keep = min(members, key=lambda i: (-len(texts[i]), i))
        for i in members:
            assert tuple(rows[i]) == (i, keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest())


def test_near_copies(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(lower(text))
        sets[i] = Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4) if words else 0))
    root = {i: i for i in texts}
    for a in texts:
        for b in texts:
            common = sum((sets[a] & sets[b]).values())
            if a < b and common and common >= 0.8 * ((sets[a] | sets[b]).total()):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    rows = neardup.near_copies(docs).collect()
    assert {r.doc_id: r.class_id for r in rows} == root
    assert all(r.class_size == list(root.values()).count(r.class_id) for r in rows)


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 8)
    words = BASE.split()
    rows = [(i, " ".join([*words[:3 * i + 3], f"new{i}", *words[3 * i + 4:]])) for i in range(40)]
    found = neardup.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0} and {r.class_size for r in found} == {40}


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    one, two = np.repeat([2.0, 1.0], [200, 100]), np.repeat([1.0, 2.5], [200, 100])
    sign = neardup.dart_signatures(np.tile(keys, 2), np.append(one, two), np.repeat([0, 1], 300), 2, 2000)
    expected = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs((sign[0] == sign[1]).mean() - expected) < 0.05


def test_totals_of_a_large_group_meet_its_rows_in_parts(spark):
    rows = spark.range(6000).selectExpr("id", "if(id < 5000, 'large', cast(id as string)) key")
    found = groups.with_totals(rows, "key", "id", n=(F.sum, F.lit(1)), least=(F.min, F.col("id")))
    assert found.filter("key = 'large' and n = 5000 and least = 0").count() == 5000
    assert found.filter("key <> 'large' and n = 1 and least = id").count() == 1000
    # As on large tables: no broadcast and no merging of small partitions.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        parts = found.filter("key = 'large'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert max(r["count"] for r in parts) < 1000


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 40), (41, 50), (60, 60)]
    found = groups.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(31)}, 40: 40, 41: 40, 50: 40}


@pytest.mark.parametrize("shard_tokens", [ngrams.SHARD_TOKENS, 300])
def test_language_model(docs, texts, monkeypatch, shard_tokens):
    monkeypatch.setattr(ngrams, "SHARD_TOKENS", shard_tokens)
    tokens = {i: [*re.findall("[^\x20\x09-\x0D]+", lower(t)), None] for i, t in texts.items()}
    learn = {i for i in texts if i % 2 == 0}
    one = Counter(w for i in learn for w in tokens[i])
    two = Counter(p for i in learn for p in zip([None, *tokens[i]], tokens[i]))
    total, share = one.total(), lambda w: (one[w] + 0.5) / (one.total() + 0.5 * (len(one) + 1))
    rows = ngrams.language_model_scores(docs, F.col("doc_id") % 2 == 0, prior=10.0).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        mine = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(mine), sum(one[w] > 0 for w in mine), total)
        assert math.isclose(r.base_score, sum(math.log10(share(w)) for w in mine), rel_tol=1e-9)
        exact = sum(math.log10((two[v, w] + 10 * share(w)) / (one[v] + 10)) for v, w in zip([None, *mine], mine))
        assert abs(r.score - exact) <= 0.001 * len(mine)


def test_no_shard_holds_a_common_word_pair_whole(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "SHARD_TOKENS", 2000)
    docs = spark.range(0, 800, 1, 16).select(
        F.col("id").alias("doc_id"), F.lit(True).alias("learn"),
        F.concat(F.repeat(F.lit("again "), 50), F.lit("and over "), F.col("id")).alias("text"))
    corpus = ngrams._count(docs)
    shards = ngrams._spread(docs, corpus, 22).groupBy("shard").agg(F.sum(F.octet_length("contexts") / 8).alias("n"))
    assert corpus.everywhere == 800 * 54
    assert max(r.n for r in shards.collect()) < 800


@pytest.mark.parametrize("shift", [0, 32])
def test_contexts_that_share_half_of_their_hash_stay_apart(shift):
    """One word after two contexts: once in the first text, twice in the second."""
    none = np.zeros(0, np.uint64)
    corpus = ngrams.Corpus(3, 1, 3, none, none, none, none)
    contexts = np.array([5 << shift, (5 << shift) + (1 << (32 - shift))], np.uint64)
    row = {"run": [1], "docs": [[8, 9]], "lengths": [[1, 2]], "words": [np.array([77], np.uint64).tobytes()],
           "repeats": [ngrams._planes(np.array([2]))], "contexts": [contexts.tobytes()],
           "owners": [ngrams._planes(np.array([1, 3]))], "times": [ngrams._planes(np.array([1, 2]))]}
    sums = ngrams._score_shard(pa.table(row), corpus, 1.0)["sums"][0].as_py()
    share = float(corpus.unigram(np.array([3]))[0])
    expected = [n * math.log10((n + share) / 4) for n in (1, 2)]
    assert np.frombuffer(sums[-8:], "<f4") == pytest.approx(expected, abs=0.002)


def test_trie_reads_a_memory_map(tmp_path):
    words = np.sort(np.random.default_rng(0).integers(0, 1 << 63, 50, dtype=np.uint64))
    contexts = np.concatenate([np.arange(i + 1) * 7 for i in range(50)]).astype(np.uint64)
    pointers = np.append(0, np.cumsum(np.arange(1, 51)))
    values = np.linspace(-3, 0, len(contexts))
    (tmp_path / "trie").write_bytes(ngrams.Trie.pack(words, pointers, contexts, values))
    trie = ngrams.Trie(np.memmap(tmp_path / "trie", np.uint8, "r"))
    assert np.allclose(trie.lookup(np.repeat(words, np.arange(1, 51)), contexts), values, atol=0.0006)
    assert np.isnan(trie.lookup(words[:2], np.array([1, 14], np.uint64))).all()


def words_of(text: str) -> list[str]:
    return re.findall("▁[^▁\n]*|\n[^▁\n]*", "▁" + text.replace(" ", "▁")) if text else []


def test_token_counts_follow_probabilities_learned_from_the_documents(docs, texts):
    path = vocabulary("piece_bpe_32k.model")
    plain = {i: t for i, t in texts.items() if t.isascii() and "\0" not in t and "  " not in t and t[:1] != " "}
    some = docs.filter(F.col("doc_id").isin(*plain))
    own = SentencePieceProcessor(model_file=path)
    counts = Counter(p for t in plain.values() for p in own.encode(t, out_type=str))
    first = tokencounts.learn_unigram(some, path, passes=0)
    for piece, n in counts.items():
        if not piece.startswith("<0x"):
            assert first.pieces[piece] == pytest.approx(math.log(n / counts.total()))
    unigram = Tokenizer(models.Unigram([("<unk>", -100.0), *first.pieces.items()], unk_id=0))
    expected = {i: [unigram.encode(w).ids for w in words_of(t)] for i, t in plain.items()}
    for r in tokencounts.token_counts(some, first).collect():
        words = [w for w in words_of(plain[r.doc_id]) if len(w) > 1]
        assert (r.n_words, r.n_tokens) == (len(words), sum(map(len, expected[r.doc_id])))


def test_each_pass_makes_the_documents_more_likely(spark, small):
    docs = read_table(spark, small, "documents")
    fitted = [tokencounts.learn_unigram(docs, vocabulary("piece_bpe_32k.model"), n) for n in range(3)]
    likely = [tokencounts.token_counts(docs, m).agg(F.sum("log_probability")).first()[0] for m in fitted]
    assert likely == sorted(set(likely))


@pytest.mark.parametrize("word", ["abcab", "▁abéc", "\nab", "ccc", "日a"])
def test_unigram_cuts_equal_all_cuts_tried(word):
    pieces = {"a": -3.0, "b": -3.0, "c": -2.0, "ab": -4.0, "bc": -4.5, "cc": -4.0, "▁ab": -5.0, "▁": -2.0}
    model = tokencounts.UnigramModel(pieces, -9.0)

    def best(text: str) -> tuple[float, int]:
        if not text:
            return 0.0, 0
        options = [(pieces[text[:k]], -1, text[k:]) for k in range(1, len(text) + 1) if text[:k] in pieces]
        if text[0] not in pieces:
            size = len(text[0].encode())
            options.append((-9.0 * size, -size, text[1:]))
        return max((p + best(rest)[0], n + best(rest)[1]) for p, n, rest in options)

    tokens, scores = model.count([word, "ab"])
    assert (scores[0], -tokens[0]) == best(word)
    cut = dict(model.cuts([word, "ab"]))[0]
    assert len(cut) == tokens[0]
    assert sum(model.byte if p == tokencounts.BYTE else pieces[p] for p in cut) == scores[0]


def test_quality_network_learns_and_scores_empty_texts(spark):
    rng = np.random.default_rng(0)
    clean = [" ".join(rng.choice(["tree", "house", "river", "of", "the"], 80)) for _ in range(200)]
    junk = [t.replace(" ", "$$ ") for t in clean]
    model = quality.ByteConvolution().fit([t.encode() for t in clean[:150] + junk[:150]], [1] * 150 + [0] * 150)
    rows = [(i, t) for i, t in enumerate([*clean[150:], *junk[150:], None, "", "x" * 400_000])]
    scores = {r.doc_id: r.score for r in quality.quality_scores(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    right = sum((scores[i] >= 0.5) == (i < 50) for i in range(100))
    assert right >= 97 and scores[100] == scores[101] and all(0 <= s <= 1 for s in scores.values())


def test_toxicity_chain_uses_earlier_categories(spark):
    # Made-up marker words stand for insults.
    rng = np.random.default_rng(0)
    common = [f"w{i}" for i in range(50)]
    labels = rng.integers(0, 2, (600, 2))
    labels = np.column_stack([labels, labels.max(1)])
    text = [" ".join([*rng.choice(common, 40), *["grumbler"] * a, *["snarlish"] * b]) for a, b, _ in labels]
    chain = toxicity.ClassifierChain.fit(text[:500], labels[:500], ["insult", "threat", "toxic"])
    rows = [(i, t, 1.0) for i, t in enumerate([*text[500:], None])]
    found = toxicity.with_toxicity(spark.createDataFrame(rows, "doc_id long, text string, scores double"), chain)
    verdict = {r.id: r.bad for r in found.select("document.doc_id", toxicity.is_toxic(chain).alias("bad")).toDF("id", "bad").collect()}
    assert np.mean([verdict[i] == bool(labels[500 + i, 2]) for i in range(100)]) >= 0.98
    assert len(chain.links[2].weights) == len(chain.links[2].keys) + 3 and 100 in verdict


def test_empty_table(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id int, text string")
    assert packing.pack_documents(none, vocabulary("byte_bpe_50k.json")).count() == 0
    assert chunking.exact_copies(none).count() == 0
    assert neardup.near_copies(none).count() == 0
    assert ngrams.language_model_scores(none, F.lit(True)).count() == 0
    assert decontamination.benchmark_overlap(none, benchmark).count() == 0
    assert decontamination.benchmark_overlap(docs, benchmark).count() == docs.count()
    assert tokencounts.token_counts(none, tokencounts.learn_unigram(none, vocabulary("piece_bpe_32k.model"))).count() == 0
    assert toxicity.with_toxicity(docs, toxicity.ClassifierChain.fit([], np.zeros((0, 1)), ["toxic"])).count() == docs.count()

"""Token ids with remembered pieces against the tokenizer library on random texts."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridpanel.llm import tokenizing
from gridpanel.llm.tokenizing import PieceEncoder

# Letters that lower-casing or composing takes apart, marks, digits of other scripts, signs.
UNUSUAL = "İıßŉǅΣςÅ\u0958\u0344\u0301\u0130\u093c²½Ⅷ٣日本한🙂’'“-_/\t\n\x0b\x85\xa0\u2028\u3000\0"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library_for_random_texts(name):
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], name), random.Random(1)
    words = ["BELEDİYESİ", "the", "don't", "x<|endoftext|>", "क़", "e\u0301", "1,000.5", "...", "a.b", "Σας"]
    texts = ["BELEDİYESİ, x", "BELEDİYESİ. x", "क़, x"]
    for _ in range(6000):
        piece = lambda: rng.choice([rng.choice(words), "".join(rng.choices(UNUSUAL + "abcXYZ09", k=rng.randint(1, 5)))])
        texts.append("".join(piece() + rng.choice([" ", ", ", ". ", ",", ".", "  ", "\n", ""]) for _ in range(rng.randint(1, 8))))
    model = Tokenizer.from_file(path)
    wrong = [t for t, ids, given in zip(texts, PieceEncoder(path).encode(pa.array(texts)), model.encode_batch(texts, add_special_tokens=False))
             if np.frombuffer(ids, "<u4").tolist() != given.ids]
    assert wrong == []


def test_memory_of_words_is_bounded_and_keeps_frequent_ones(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED", 100)
    encoder = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sent, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda words: sent.extend(words) or encode(words))
    for i in range(40):
        encoder.encode(pa.array([f"often {' '.join(f'w{i}x{k}' for k in range(20))} often"]))
        assert len(encoder.known) + len(encoder.earlier) <= 2 * (100 + 25)
    assert sent.count(" often") == 1


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_are_encoded_many_to_a_text(name):
    encoder, sent = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name)), []
    model, text = encoder.tokenizer, "".join(f" é{chr(97 + i // 26)}{chr(97 + i % 26)}q," for i in range(676))
    encode = lambda texts, **options: sent.extend(texts) or model.encode_batch(texts, **options)
    encoder.tokenizer = SimpleNamespace(encode_batch=encode, encode_batch_fast=encode)
    ids = np.frombuffer(encoder.encode(pa.array([text]))[0], "<u4")
    assert ids.tolist() == model.encode(text, add_special_tokens=False).ids
    assert len(sent) < 100


def test_encoding_starts_no_threads():
    code = ("import os, sys, pyarrow as pa; from gridpanel.llm.tokenizing import encoder; e = encoder(sys.argv[1]); "
            "before = len(os.listdir('/proc/self/task')); e.encode(pa.array([' '.join(map(str, range(20000)))])); "
            "print(len(os.listdir('/proc/self/task')) - before)")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    root = os.path.dirname(os.path.dirname(os.path.dirname(tokenizing.__file__)))
    done = subprocess.run([sys.executable, "-c", code, path], env=env, cwd=root, capture_output=True, text=True, check=True)
    assert done.stdout.strip() == "0"

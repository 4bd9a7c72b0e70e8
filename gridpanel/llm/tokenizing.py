"""Token ids of whole texts, with the ids of repeated words remembered.

Subword models never join characters across the places where their pre-tokenizer cuts, so
a text can be cut there first and each distinct piece encoded once. Corpora repeat most
words, which makes this many times faster than encoding every text anew, with equal ids.
Cutting, finding the distinct pieces and joining their ids are Arrow operations.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Words met since the last change of generations; those of the generation before are kept too.
MAX_REMEMBERED = 300_000
WORDS_PER_TEXT = 32
# White space next to white space, in the widest reading, or the cut mark itself.
_UNSAFE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]{2}|\x00"


class PieceEncoder:
    """Encodes texts with a `tokenizers` file; ids are little-endian unsigned 32-bit bytes.

    Handles the two pre-tokenizers that cut at blanks: byte-level models, where a blank
    belongs to the word after it, and models that drop white space. Every other file is
    encoded text by text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        described = str(self.tokenizer.pre_tokenizer)
        self.keeps_blanks = (described.startswith("ByteLevel(add_prefix_space=False")
                             and "use_regex=True" in described and self.tokenizer.normalizer is None)
        self.drops_blanks = "behavior=Removed, invert=True" in described and r"[^\s" in described
        self.lowers = self.drops_blanks and "Lowercase()" in str(self.tokenizer.normalizer)
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        # Tokens at the border of a word, by id: with the blank before it, or the mark of its end.
        vocabulary = self.tokenizer.get_vocab()
        self.at_border = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.at_border[[i for token, i in vocabulary.items()
                        if (token.endswith("</w>") if self.drops_blanks else token.startswith("Ġ"))]] = True

    def _encode_texts(self, texts: list[str]) -> Iterator[bytes]:
        encode = getattr(self.tokenizer, "encode_batch_fast", self.tokenizer.encode_batch)
        for i in range(0, len(texts), 5000):
            for e in encode(texts[i:i + 5000], add_special_tokens=False):
                yield array("I", e.ids).tobytes()

    def _joins(self, piece: str) -> bool:
        """Whether a piece has one border at most, so that its ids can be told from its neighbours'."""
        if self.drops_blanks:
            return piece.lower().isalpha() and unicodedata.is_normalized("NFC", piece)
        return piece[:1] == " " and len(piece) > 1

    def _encode(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of each piece; words are encoded many to a text, which is cut at their borders."""
        joined = [p for p in pieces if self._joins(p)]
        groups = [joined[i:i + WORDS_PER_TEXT] for i in range(0, len(joined), WORDS_PER_TEXT)]
        blank, found = " " if self.drops_blanks else "", {}
        for group, ids in zip(groups, self._encode_texts([blank.join(g) for g in groups])):
            borders = np.flatnonzero(self.at_border[np.frombuffer(ids, np.uint32)]) + self.drops_blanks
            cuts = (4 * borders).tolist()
            cuts = [0, *cuts] if self.drops_blanks else [*cuts, len(ids)]
            if len(cuts) == len(group) + 1 and cuts[0] == 0 and cuts[-1] == len(ids):
                found.update(zip(group, [ids[a:b] for a, b in zip(cuts, cuts[1:])]))
        alone = [p for p in pieces if p not in found]
        found.update(zip(alone, self._encode_texts(alone)))
        return found

    def _split(self, piece: str) -> tuple[str, str]:
        """(word, closing comma or full stop): two pieces, if a letter or digit ends the word.

        Models that normalise texts can turn a letter into one with a mark, which stays with
        what follows; so the last character counts as it is after that.
        """
        if self.lowers and piece.isascii():
            piece = piece.lower()
        if piece[-1:] in (",", "."):
            last = piece[-2:-1]
            if not last.isascii():
                last = unicodedata.normalize("NFC", last).lower()[-1:]
            if last.isalnum():
                return piece[:-1], piece[-1]
        return piece, ""

    def _of_pieces(self, pieces: list[str]) -> pa.Array:
        split = [self._split(p) for p in pieces] if self.drops_blanks else []
        words = [word for word, _ in split] or pieces
        if len(self.known) > MAX_REMEMBERED:
            self.known, self.earlier = {}, self.known
        known, earlier = self.known, self.earlier
        missing = [p for p in ({",", ".", *words} if split else pieces) if p not in known]
        known.update((p, earlier[p]) for p in missing if p in earlier)
        new = [p for p in missing if p not in known]
        known.update(self._encode(new))
        ids = [known[word] for word in words]
        if split:
            ends = {"": b"", ",": known[","], ".": known["."]}
            ids = [word + ends[end] for word, (_, end) in zip(ids, split)]
        for p in new:
            if len(p) > 200:
                del known[p]
        at = np.cumsum([0, *map(len, ids)], dtype=np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(at), pa.py_buffer(b"".join(ids))])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text; NULL counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if self.drops_blanks:
            whole = np.zeros(len(texts), bool)
            marked, mark = pc.replace_substring(texts, "\n", " "), " "
        elif self.keeps_blanks:
            whole = pc.match_substring_regex(texts, _UNSAFE).to_numpy(zero_copy_only=False)
            marked = pc.replace_substring(pc.replace_substring(texts, "\n", "\0\n\0"), " ", "\0 ")
            mark = "\0"
        else:
            return list(self._encode_texts(texts.to_pylist()))
        if whole.any():
            out = np.empty(len(texts), object)
            out[whole] = list(self._encode_texts(texts.filter(pa.array(whole)).to_pylist()))
            out[~whole] = self.encode(texts.filter(pa.array(~whole)))
            return out.tolist()
        lists = pc.split_pattern(marked, mark)
        pieces = lists.flatten().dictionary_encode()
        ids = self._of_pieces(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()).take(pieces.indices)
        data, at = ids.buffers()[2], np.frombuffer(ids.buffers()[1], np.int64)
        at = at[ids.offset:ids.offset + len(ids) + 1]
        ends = at[np.asarray(lists.offsets) - lists.offsets[0].as_py()].tolist()
        view = memoryview(data) if data is not None else memoryview(b"")
        return [bytes(view[a:b]) for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a vocabulary file, kept for all tasks of a worker process.

    A task has one core, so the tokenizer starts no threads unless the environment asks for them.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceEncoder(path)

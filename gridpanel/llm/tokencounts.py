"""Token counts of texts under a unigram subword model learned from the documents.

A unigram model cuts a word into the pieces whose log probabilities have the largest sum.
The best sum for the first characters of a word does not depend on what follows, so distinct
words are put in a trie and each trie node, that is each shared prefix, is scored once. The
nodes where words end hold the words' token counts.

The pieces come from a vocabulary file, their probabilities from the documents: the first
estimate counts the pieces into which the file's own tokenizer cuts all words; each further
pass counts those of the best cuts under the estimate before it, which makes the documents
more likely. Passes run over the distinct words with their frequencies; only one count per
piece of the vocabulary reaches the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpanel.llm.staging import staged, text_slices

SPACE = "▁"
BYTE = ""  # stands for all byte tokens among counted pieces


class UnigramModel:
    """Pieces with log probabilities; a character that is no piece counts as its UTF-8 bytes,
    each with log probability `byte`.

    Ties go to fewer tokens, then to the longer last piece.
    """

    def __init__(self, pieces: dict[str, float], byte: float):
        self.pieces, self.byte = pieces, byte
        self.beginnings = {p[:k] for p in pieces for k in range(1, len(p))}

    @classmethod
    def from_counts(cls, vocabulary: list[str], counts: dict[str, int]) -> UnigramModel:
        """Probabilities in proportion to counts, those of BYTE shared by the 256 bytes.

        What was never counted is e**10 times less likely than the rarest piece.
        """
        total = np.log(max(sum(counts.values()), 1))
        unseen = float(np.log(min(counts.values(), default=1)) - total - 10)
        known = {p: float(np.log(n) - total) for p, n in counts.items()}
        return cls({p: known.get(p, unseen) for p in vocabulary}, known.get(BYTE, unseen) - float(np.log(256)))

    def _paths(self, words: list[str]) -> Iterator[tuple[int, list[float], list[int], list[int]]]:
        """Index of each of the distinct words and its best cut: for every prefix the log
        probability, the tokens and the start of the last piece.

        The trie is walked in sorted order: the results of the current path stay on stacks
        and a word starts from the prefix it shares with the word before it.
        """
        scores, tokens, starts = [0.0], [0], [0]
        open_: list[list[int]] = [[]]  # for each prefix, where pieces start that can go on
        before, get, beginnings = "", self.pieces.get, self.beginnings
        for i in sorted(range(len(words)), key=words.__getitem__):
            word = words[i]
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            for stack in (scores, tokens, starts, open_):
                del stack[shared + 1:]
            for last in range(shared, len(word)):
                letter = word[last]
                piece, size = get(letter), 1
                if piece is None:
                    size = len(letter.encode("utf-8", "surrogatepass"))
                    piece = size * self.byte
                best, n, at = scores[last] + piece, tokens[last] + size, last
                going = [last] if letter in beginnings else []
                for start in open_[last]:
                    part = word[start:last + 1]
                    piece = get(part)
                    if piece is not None:
                        score = scores[start] + piece
                        if score > best or score == best and (tokens[start] + 1, start) < (n, at):
                            best, n, at = score, tokens[start] + 1, start
                    if part in beginnings:
                        going.append(start)
                scores.append(best)
                tokens.append(n)
                starts.append(at)
                open_.append(going)
            yield i, scores, tokens, starts
            before = word

    def count(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(tokens, log probability) of each of the words, which must be distinct."""
        counts, sums = np.zeros(len(words), np.int64), np.zeros(len(words))
        for i, scores, tokens, _ in self._paths(words):
            counts[i], sums[i] = tokens[-1], scores[-1]
        return counts, sums

    def cuts(self, words: list[str]) -> Iterator[tuple[int, list[str]]]:
        """Index and pieces (in reverse) of each of the distinct words; BYTE for each byte."""
        for i, _, tokens, starts in self._paths(words):
            word, end, pieces = words[i], len(words[i]), []
            while end:
                start = starts[end]
                piece = word[start:end]
                pieces += [piece] if piece in self.pieces else [BYTE] * (tokens[end] - tokens[start])
                end = start
            yield i, pieces


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def vocabulary_pieces(path: str) -> list[str]:
    """The pieces of a sentencepiece file that stand for text, byte tokens left out."""
    model = _tokenizer(path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def _own_cuts(path: str, words: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Like UnigramModel.cuts, by the file's own tokenizer. A word without a blank before it
    is cut behind a line end, which joins no piece and is taken off again."""
    model = _tokenizer(path)
    inner = [not w.startswith(SPACE) for w in words]
    found = model.encode(["\n" + w if i else w[1:] for i, w in zip(inner, words)], num_threads=1)
    for i, ids in enumerate(found):
        if inner[i]:
            ids = ids[2:]  # the blank that the tokenizer puts first, and the line end
        elif words[i] == SPACE:
            yield i, [SPACE]
            continue
        yield i, [BYTE if model.is_byte(t) or model.is_unknown(t) else model.id_to_piece(t) for t in ids]


def _words(texts: pa.Array) -> pa.ListArray:
    """Each text's words, a new one at every blank and line end, which it begins with.

    The tokenizer puts a blank before a text. NUL marks the cuts; one in a text is replaced
    by another character that is a single byte token, too.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    texts = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(blank, texts, nothing))
    texts = pc.replace_substring(pc.replace_substring(texts, "\0", "\1"), "\n", "\0\n")
    return pc.split_pattern(pc.replace_substring(texts, " ", "\0" + SPACE), "\0")


def word_frequencies(docs: DataFrame) -> DataFrame:
    """word and n, its occurrences, of all texts of docs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=16 << 20):
            found = pc.value_counts(_words(batch["text"]).flatten())
            yield pa.record_batch([found.field(0).cast(pa.string()), found.field(1)], names=["word", "n"])

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .filter("word <> ''").groupBy("word").agg(F.sum("n").alias("n")))


def _piece_counts(words: DataFrame, cuts: Callable[[list[str]], Iterator[tuple[int, list[str]]]]) -> dict[str, int]:
    """Occurrences of each piece in the given cuts of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used: Counter[str] = Counter()
        for batch in batches:
            n = batch["n"].to_pylist()
            for i, pieces in cuts(batch["word"].to_pylist()):
                for piece in pieces:
                    used[piece] += n[i]
        yield pa.record_batch([pa.array(used.keys(), pa.string()), pa.array(used.values(), pa.int64())],
                              names=["piece", "n"])

    rows = words.mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return {r.piece: r.n for r in rows.collect()}


def learn_unigram(docs: DataFrame, vocabulary: str, passes: int = 1) -> UnigramModel:
    """Unigram model of the pieces of a sentencepiece file, fitted to all texts of docs.

    passes counts the estimates after the first one. More of them raise the likelihood and
    lead away from the cuts of the file's own tokenizer. Needs a checkpoint folder.
    """
    words, pieces = staged(word_frequencies(docs)), vocabulary_pieces(vocabulary)
    model = UnigramModel.from_counts(pieces, _piece_counts(words, lambda some: _own_cuts(vocabulary, some)))
    for _ in range(passes):
        model = UnigramModel.from_counts(pieces, _piece_counts(words, model.cuts))
    return model


def token_counts(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """doc_id, n_words, n_tokens and log_probability of every text of docs(doc_id, text).

    Words are the text between blanks and line ends. A blank belongs to the word after it, as
    the model stores word starts; a line end is a token of its own. NULL and empty texts have
    no words and no tokens. Repeated rows and rows with a NULL doc_id are counted like all
    others; other columns are ignored. One pass over the table, no shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=16 << 20):
            lists = _words(batch["text"])
            words = lists.flatten().dictionary_encode()
            distinct = words.dictionary.to_pylist()
            tokens, scores = model.count(distinct)
            real = np.array([len(w) > 1 for w in distinct], np.int64)
            codes, ends = np.asarray(words.indices), np.asarray(lists.offsets)
            sums = [np.concatenate([[0], np.cumsum(x[codes])])[ends - ends[0]] for x in (real, tokens, scores)]
            yield pa.record_batch([batch["doc_id"], *(pa.array(np.diff(s)) for s in sums)],
                                  names=["doc_id", "n_words", "n_tokens", "log_probability"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        count, "doc_id long, n_words long, n_tokens long, log_probability double")

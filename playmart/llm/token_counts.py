"""Exact token counts of every prefix of a text, for a byte-level BPE vocabulary.

A dynamic programme gives the token count of every prefix. The last token of a
prefix is the one vocabulary entry that ends there and that byte-pair encoding
leaves standing beside the last token of the prefix before it, so

    count(prefix) = count(prefix without its last token) + 1.

Encoding works piece by piece (a word, a number, a run of signs or spaces), so
the tables of pieces are kept and reused, and a text's own table only adds up
its pieces. With it, "how many tokens has this prefix" and "how much text fits
a budget" are look-ups; the text is not encoded again.

The counts equal those of the tokenizers library for the same file, without
special tokens being added; where a special string stands in a text, it is one
token, as is that library's default.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How byte-level BPE cuts a text into pieces. White space is spelled out, since
#: libraries differ in what else their shorthand takes in.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: Pieces whose tables a worker keeps; beyond that it starts afresh.
KEPT_PIECES = 800_000


def _byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable sign; this maps signs back."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Tables(dict):
    """The prefix tables of pieces seen so far; a missing one is worked out and kept."""

    def __init__(self, make: Callable[[str], Sequence[int]]) -> None:
        self.make = make

    def __missing__(self, piece: str) -> Sequence[int]:
        if len(self) >= KEPT_PIECES:
            self.clear()
        found = self[piece] = self.make(piece)
        return found


class PrefixCounter:
    """Token counts of prefixes for one vocabulary file of the tokenizers library."""

    def __init__(self, vocabulary: str) -> None:
        model = json.loads(vocabulary)
        sign = _byte_of_sign()

        def bytes_of(token: str) -> bytes:
            return bytes(sign[c] for c in token)

        self.tokens = [b"", *map(bytes_of, model["model"]["vocab"])]
        #: The tokens by their bytes, one level for each; a token's place in the list stands at its end, under -1.
        self.tree: dict = {}
        for i, token in enumerate(self.tokens[1:], 1):
            node = self.tree
            for byte in token:
                node = node.setdefault(byte, {})
            node[-1] = i
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.rank = {(bytes_of(a), bytes_of(b)): i for i, (a, b) in enumerate(merges)}
        special = sorted((t["content"] for t in model["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.pieces = regex.compile(PIECES)
        self.blank = regex.compile(r"\p{White_Space}+")
        self.neighbours: dict[int, bool] = {}
        self.tables = _Tables(self.piece_counts)

    def _encode(self, word: bytes) -> list[bytes]:
        """Byte-pair encoding by the merge list; only ever used on a few bytes."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            best = min(zip(parts, parts[1:]), key=lambda p: self.rank.get(p, len(self.rank)))
            if best not in self.rank:
                break
            merged, i = [], 0
            while i < len(parts):
                step = 2 if tuple(parts[i : i + 2]) == best else 1
                merged.append(b"".join(parts[i : i + step]))
                i += step
            parts = merged
        return parts

    def _stand(self, before: int, token: int) -> bool:
        """Whether the encoding keeps these two tokens apart, just as they are."""
        if len(self.neighbours) >= KEPT_PIECES:
            self.neighbours.clear()
        pair = [self.tokens[i] for i in (before, token) if i]
        stand = self._encode(b"".join(pair)) == pair
        self.neighbours[before * len(self.tokens) + token] = stand
        return stand

    def piece_counts(self, piece: str) -> Sequence[int]:
        """Tokens of the first 1, 2, ... characters of a piece."""
        word, size, known = piece.encode(), len(self.tokens), self.neighbours.get
        count, last = [0] * (len(word) + 1), [0] * (len(word) + 1)
        for start in range(len(word)):
            node, before, end = self.tree, last[start], start
            for byte in memoryview(word)[start:]:
                node = node.get(byte)
                if node is None:
                    break
                end += 1
                if -1 in node and not count[end]:
                    token = node[-1]
                    stand = known(before * size + token)
                    if stand or stand is None and self._stand(before, token):
                        count[end], last[end] = count[start] + 1, token
        ends = accumulate(len(c.encode()) for c in piece) if len(word) > len(piece) else range(1, len(word) + 1)
        found = [count[e] for e in ends]
        found = bytes(found) if max(found) < 256 else tuple(found)  # bytes take an eighth of the memory
        return found

    def boundaries(self, text: str) -> tuple[list[str], list[int]]:
        """The pieces of a text without special strings, and the token count before each and at the end."""
        pieces = self.pieces.findall(text)
        return pieces, list(accumulate(map(itemgetter(-1), map(self.tables.__getitem__, pieces)), initial=0))

    def total(self, text: str) -> int:
        """Tokens of a whole text: the last entry of its prefix table."""
        parts = self.special.split(text) if self.special.search(text) else [text]
        return len(parts) - 1 + sum(self.boundaries(part)[1][-1] for part in parts)

    def prefix_counts(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, 2, ... characters of a text, each as if the text ended there."""
        table, before, start = [0], 0, 0
        for mark in [*self.special.finditer(text), None]:
            end = mark.end() if mark else len(text)
            # Up to its last character, a special string is ordinary text.
            part = self._plain_prefixes(text[start:end])
            table += [before + n for n in part[1:]]
            if mark:
                before += self.boundaries(text[start : mark.start()])[1][-1] + 1
                table[-1], start = before, end
        return np.array(table)

    def _plain_prefixes(self, text: str) -> list[int]:
        table = [0]
        pieces, counts = self.boundaries(text)
        space, before = "", 0
        for piece, count in zip(pieces, counts):
            # White space that now ends the text is a single piece, whatever follows it.
            lead = len(piece) if self.blank.fullmatch(piece) else int(piece[0] == " ")
            if not space:
                before = count
            space += piece[:lead]
            if lead:
                table += [before + n for n in self.tables[space][-lead:]]
            if lead < len(piece):
                inside = self.tables[piece]
                if piece in ("'re", "'ve", "'ll"):
                    # Cut short, these are a sign and a letter, two pieces.
                    inside = (1, 2, inside[-1])
                table += [count + n for n in inside[lead:]]
                space = ""
        return table

    def fit(self, text: str, budget: int) -> int:
        """The most characters from the start of ``text`` that make at most ``budget`` tokens."""
        return int(np.flatnonzero(self.prefix_counts(text) <= budget)[-1])


@lru_cache(maxsize=4)
def _counter(vocabulary: str) -> PrefixCounter:
    """One counter per worker and vocabulary, so that later tasks find its tables."""
    return PrefixCounter(vocabulary)


def count_tokens(
    documents: DataFrame, vocabulary_file: str, doc_id: str = "doc_id", text: str = "text", limit: int = 1024
) -> DataFrame:
    """One row per document: (doc_id, n_bytes, n_tokens, over_limit).

    A null text counts as empty. Rows stay in their partitions; nothing is shuffled.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(_read(vocabulary_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            texts = [x.as_py() or "" for x in batch.column(1)]
            tokens = [counter.total(t) for t in texts]
            columns = [
                batch.column(0),
                pa.array([len(t.encode()) for t in texts], pa.int64()),
                pa.array(tokens, pa.int64()),
                pa.array([n > limit for n in tokens], pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(doc_id, text).mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean"
    )


def prefix_tables(
    documents: DataFrame, vocabulary_file: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: (doc_id, counts), where counts[i] is the token count of the first i characters."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(_read(vocabulary_file))

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            for i in range(batch.num_rows):
                counts = counter.prefix_counts(batch.column(1)[i].as_py() or "")
                columns = [batch.column(0).slice(i, 1), pa.array([counts], pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "counts"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(doc_id, text).mapInArrow(tables, f"doc_id {kind}, counts array<int>")


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()

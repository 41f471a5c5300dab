"""Remove passages that a document with a smaller id already holds.

A window is a fixed number of consecutive words. Every window of every
document gets a Rabin-Karp hash. The hashes are dealt to buckets by value, and
each bucket finds which of its windows an earlier document has too. Windows
that repeat run into one another, so each document loses whole passages: the
largest intervals of words that such windows cover.

Words are runs of anything but ASCII white space, compared unchanged. Windows
are judged on the texts as they came, not on what is left of them. Hashes have
64 bits. A window that one batch of documents repeats leaves the batch once, so
that even a passage found everywhere stays a short list in its bucket.

A document without an id is left whole and takes nothing from others; rows that
share an id take nothing from one another. A null text counts as empty, and a
text shorter than a window has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F

from playmart.llm.frames import free_name, put_column

#: Odd factor of the rolling hash, modulo two to the power of 64.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Words a worker hashes at once, and hashes it remembers.
SLICE_WORDS = 1_000_000
KEPT_WORDS = 300_000
#: Text bytes that give one bucket: about four million windows.
BUCKET_BYTES = 24 << 20


class _WordHashes(dict):
    """Hashes of the words met so far."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > KEPT_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``window`` word hashes; none if there are fewer words."""
    found = np.zeros(max(0, len(words) - window + 1), np.uint64)
    for i in range(window if len(found) else 0):
        found = found * FACTOR + words[i : i + len(found)]
    return found


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys starts, over sorted keys."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


def _packed(ids: pa.Array, bucket: np.ndarray, document: np.ndarray, hashes: np.ndarray, settled: bool) -> pa.RecordBatch:
    """One row per bucket: its documents, how many hashes each has, and the hashes."""
    order = np.lexsort((document, bucket))
    bucket, document, hashes = bucket[order], document[order], hashes[order]
    pairs, rows = _runs(bucket, document), _runs(bucket)
    sizes = np.diff(np.append(pairs, len(hashes))).astype(np.int32)
    lists = pa.array(np.append(np.searchsorted(pairs, rows), len(pairs)), pa.int32())
    data = pa.py_buffer(hashes.tobytes())
    ends = pa.py_buffer((np.append(rows, len(hashes)) * 8).astype(np.int32).tobytes())
    columns = [
        pa.array(bucket[rows], pa.int32()),
        pa.array(np.full(len(rows), settled)),
        pa.ListArray.from_arrays(lists, ids.take(pa.array(document[pairs]))),
        pa.ListArray.from_arrays(lists, pa.array(sizes)),
        pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, ends, data]),
    ]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "settled", "ids", "sizes", "hashes"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and word hashes of documents, about ``SLICE_WORDS`` words at a time, ids ascending."""
    known = _WordHashes()
    for batch in batches:
        batch = batch.filter(batch.column(0).is_valid())
        batch = batch.take(pc.sort_indices(batch.column(0)))
        start, total, words = 0, 0, []
        for i, text in enumerate(batch.column(1)):
            words.append(known.of((text.as_py() or b"").split()))
            total += len(words[-1])
            if total >= SLICE_WORDS or i == len(batch) - 1:
                yield batch.column(0).slice(start, i + 1 - start), words
                start, total, words = i + 1, 0, []


def _ask(buckets: int, window: int):
    """Deal the windows of documents to buckets.

    A window met in several documents of a slice is asked about for the first
    one only; for the others it is settled that they repeat it.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words in _slices(batches):
            hashes = [window_hashes(w, window) for w in words]
            document = np.repeat(np.arange(len(words)), [len(h) for h in hashes])
            hashes = np.concatenate(hashes)
            if not len(hashes):
                continue
            order = np.argsort(hashes, kind="stable")
            hashes, document = hashes[order], document[order]
            pairs = _runs(hashes, document)
            hashes, document = hashes[pairs], document[pairs]
            starts = _runs(hashes)
            # Documents ascend by id; those with the first one's id do not repeat it.
            same = np.append(0, np.cumsum(_differs(ids)))[document]
            first = np.repeat(starts, np.diff(np.append(starts, len(hashes))))
            again = same > same[first]
            asked = starts
            yield _packed(ids, _bucket(hashes[asked], buckets), document[asked], hashes[asked], False)
            if again.any():
                # Dealt by document, since one hash may be settled for very many.
                spread = (document[again] + int(hashes[0] % np.uint64(buckets))) % buckets
                yield _packed(ids, spread, document[again], hashes[again], True)

    return deal


def _differs(ids: pa.Array) -> np.ndarray:
    """Whether each id but the first differs from the one before."""
    return pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False).astype(np.int64)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def _answer(table: pa.Table) -> pa.Table:
    """The windows of one bucket that a document with a smaller id has too, each with the document."""
    ids = pc.list_flatten(table["ids"]).combine_chunks()
    sizes = pc.list_flatten(table["sizes"]).to_numpy()
    asked = ~np.repeat(table["settled"].to_numpy(), pc.list_value_length(table["ids"]).to_numpy())
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
    document = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
    rank = pc.rank(ids, sort_keys="ascending", tiebreaker="dense").to_numpy().astype(np.int32)
    repeated = ~asked[document]
    at = np.flatnonzero(asked[document])
    if len(at):
        at = at[np.lexsort((rank[document[at]], hashes[at]))]
        starts = _runs(hashes[at])
        first = np.repeat(rank[document[at[starts]]], np.diff(np.append(starts, len(at))))
        repeated[at] = rank[document[at]] > first
    return pa.table({"id": ids.take(pa.array(document[repeated])), "hash": hashes[repeated].view(np.int64)})


def repeated_windows(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """(id, hashes): hashes of the windows that each document repeats from one with a smaller id.

    Documents that repeat nothing have no row.
    """
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    kind = documents.schema[doc_id].dataType.simpleString()
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    return (
        rows.mapInArrow(
            _ask(1 + size // BUCKET_BYTES, window),
            f"bucket int, settled boolean, ids array<{kind}>, sizes array<int>, hashes binary",
        )
        .groupBy("bucket")
        .applyInArrow(_answer, f"id {kind}, hash long")
        .groupBy("id")
        .agg(F.collect_list("hash").alias("hashes"))
    )


def drop_repeated_passages(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13
) -> DataFrame:
    """``documents`` without the passages that a document with a smaller id holds.

    The words kept are joined by one space. Adds ``n_words`` (before), ``n_removed``
    and ``removed``, the passages as intervals of word positions, both ends included.
    """

    @F.arrow_udf("text string, n_words long, n_removed long, removed array<struct<first:int,last:int>>")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        known, rows = _WordHashes(), []
        for value, found in zip(texts, repeated):
            words = (value.as_py() or b"").split()
            keep, spans = np.ones(len(words), bool), []
            if found.is_valid:
                gone = found.values.to_numpy().view(np.uint64)
                starts = np.flatnonzero(np.isin(window_hashes(known.of(words), window), gone))
                # Windows that overlap or touch are one passage.
                breaks = np.flatnonzero(np.diff(starts) > window) + 1
                for run in np.split(starts, breaks):
                    keep[run[0] : run[-1] + window] = False
                    spans.append({"first": int(run[0]), "last": int(run[-1]) + window - 1})
                words = [w for w, kept in zip(words, keep) if kept]
            rows.append(
                {"text": b" ".join(words).decode(), "n_words": len(keep), "n_removed": len(keep) - len(words), "removed": spans}
            )
        kinds = pa.struct([("first", pa.int32()), ("last", pa.int32())])
        return pa.array(
            rows, pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("removed", pa.list_(kinds))])
        )

    key, cut_text = free_name(documents, "repeated_id"), free_name(documents, "cut_text")
    hashes = free_name(documents, "repeated_hashes")
    repeated = repeated_windows(documents, doc_id, text, window).select(F.col("id").alias(key), F.col("hashes").alias(hashes))
    joined = documents.join(repeated, documents[doc_id] == repeated[key], "left").drop(key)
    found = joined.withColumn(cut_text, cut(F.col(text).cast("binary"), F.col(hashes))).drop(hashes)
    for name in ("n_words", "n_removed", "removed"):
        found = put_column(found, name, F.col(cut_text)[name])
    return put_column(found, text, F.col(cut_text)["text"]).drop(cut_text)

"""Remove lines that many documents repeat, with an index of line hashes that grows by batches.

The index is a folder of sorted runs, as in a log-structured merge tree. A run
holds one row per line hash with the number of documents that have the line.
Each batch is first merged against the settled runs, which hold the hashes
known to be in enough documents, and adds the rest as a run of its own. When a
level has ``fanout`` runs they are compacted into one run of the next level.
Memory and work per batch follow the batch, not the corpus.

A line's key is the line without white space at its ends and with A-Z in lower
case. Hashes have 64 bits. A null text counts as one empty line. Rows that are
equal count as one document each, and an empty table gives an empty one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from playmart.llm.frames import broadcast_if_small, document_key, free_name, put_column
from playmart.session import cut_lineage, scratch_dir

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    """The lines of a text, empty ones included."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hash(line: Column, min_chars: int) -> Column:
    """Hash of a line's key; null if the key has fewer than ``min_chars`` code points."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    key = F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))
    return F.when(F.char_length(bare) >= min_chars, F.xxhash64(key))


class LineIndex:
    """Levelled sorted runs of (hash, documents) under ``folder``, on storage that executors share."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 10,
        min_chars: int = 1,
        fanout: int = 4,
    ) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self.min_documents, self.min_chars, self.fanout = min_documents, min_chars, fanout
        self.levels: list[list[str]] = []
        self.settled: list[str] = []

    def _read(self, runs: list[str]) -> DataFrame:
        return self.spark.read.schema("hash bigint, documents bigint").parquet(*runs)

    def _write(self, counts: DataFrame) -> str:
        run = f"{self.folder}/run-{uuid.uuid4().hex[:12]}"
        counts.sortWithinPartitions("hash").write.parquet(run)
        return run

    def add(self, documents: DataFrame, text: str = "text") -> None:
        """Count the lines of one batch of documents, each line once per document."""
        hashes = F.transform(text_lines(documents[text]), lambda x: line_hash(x, self.min_chars))
        batch = (
            documents.select(F.explode(F.array_distinct(hashes)).alias("hash"))
            .where("hash IS NOT NULL")
            .groupBy("hash")
            .agg(F.count(F.lit(1)).alias("documents"))
        )
        if self.settled:
            batch = batch.join(self._read(self.settled), "hash", "left_anti")
        self._push(0, self._write(batch))

    def _push(self, level: int, run: str) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            self._compact(level)

    def _compact(self, level: int) -> None:
        """Merge the runs of a level; hashes in enough documents settle, the others move up."""
        merged = self._read([self._write(self._sums(self.levels[level]))])
        enough = F.col("documents") >= self.min_documents
        self.settled.append(self._write(merged.where(enough)))
        self.levels[level] = []
        self._push(level + 1, self._write(merged.where(~enough)))

    def _sums(self, runs: list[str]) -> DataFrame:
        return self._read(runs).groupBy("hash").agg(F.sum("documents").alias("documents"))

    def repeated(self) -> DataFrame:
        """The hashes of all lines found in at least ``min_documents`` documents so far."""
        runs = [run for level in self.levels for run in level] + self.settled
        if not runs:
            return self.spark.createDataFrame([], "hash bigint")
        return self._sums(runs).where(F.col("documents") >= self.min_documents).select("hash")


def drop_repeated_lines(
    documents: DataFrame, index: LineIndex, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``documents`` without the lines that ``index`` holds as repeated.

    Adds ``n_lines`` (before dropping) and ``n_dropped``. Other lines keep
    their order and are joined by a line feed. Only hashes and positions of
    lines are shuffled to find the repeated ones.
    """
    key, drop = free_name(documents, "key"), free_name(documents, "drop")
    keyed = documents.withColumn(key, document_key(doc_id, text))
    hashes = F.transform(text_lines(F.col(text)), lambda x: line_hash(x, index.min_chars))
    # Where the repeated lines are few enough to send around, a very common one gathers nowhere.
    repeated = broadcast_if_small(cut_lineage(index.repeated()))
    dropped = (
        keyed.select(F.col(key), F.posexplode(hashes).alias("at", "hash"))
        .where("hash IS NOT NULL")
        .join(repeated, "hash", "left_semi")
        .groupBy(key)
        .agg(F.array_sort(F.collect_set("at")).alias(drop))
    )
    lines, gone = text_lines(F.col(text)), F.coalesce(F.col(drop), F.array().cast("array<int>"))

    def stretch(i: Column) -> Column:
        """The lines between two dropped ones."""
        start = F.when(i == 0, F.lit(0)).otherwise(F.get(gone, i - 1) + 1)
        end = F.coalesce(F.get(gone, i), F.size(lines))
        return F.slice(lines, start + 1, end - start)

    kept = F.when(F.col(drop).isNull(), F.coalesce(F.col(text), F.lit(""))).otherwise(
        F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), stretch)), "\n")
    )
    found = keyed.join(dropped, key, "left")
    found = put_column(found, "n_lines", F.size(lines).cast("long"))
    found = put_column(found, "n_dropped", F.size(gone).cast("long"))
    return put_column(found, text, kept).drop(key, drop)


def index_in_batches(documents: DataFrame, batches: int = 6, doc_id: str = "doc_id", text: str = "text", fanout: int = 3) -> LineIndex:
    """A line index over a stored table, which it takes in ``batches`` batches.

    A table of many files is dealt by file, so that each is read once; otherwise
    rows are dealt by id. Runs are compacted as soon as there are ``fanout``, and
    later batches leave out what has settled by then.
    """
    spark = documents.sparkSession
    index = LineIndex(spark, scratch_dir(spark, "line-runs"), fanout=fanout)
    by_file = len(documents.inputFiles()) >= 8 * batches
    batch = F.pmod(F.xxhash64("_metadata.file_path" if by_file else doc_id), F.lit(batches))
    for i in range(batches):
        index.add(documents.where(batch == i), text)
    return index

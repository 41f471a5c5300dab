"""Turn a table of documents into the shards of a training corpus.

The stages drop toxic texts, keep one of each group of near duplicates, drop
texts that hold benchmark questions, mix the sources to their target weights
in blocks of equal length and deal these to shards. Each stage reads what the one
before it wrote.

Null and empty texts pass the first three stages and give the mix no words. Of
documents that tie, the one with the smallest id is kept. Equal rows count as one
near-duplicate group, and an empty table gives an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playmart.llm import decontaminate, mixing, sharding, simhash, toxicity
from playmart.llm.frames import document_key, free_name
from playmart.llm.jobs import SHARDS
from playmart.session import scratch_dir
from playmart.sources.tables import read_table, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models do not reject."""
    score = free_name(docs, "score")
    model = toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_texts(docs, model, docs.columns, score=score).where(F.col(score) < 0.5).drop(score)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, F.struct("doc_id", document_key("doc_id", "text").alias("text")))
    groups = simhash.near_duplicate_groups(keyed, key)
    kept = groups.select(F.col("component_id").alias("kept")).distinct()
    return keyed.join(kept, keyed[key] == kept["kept"], "left_semi").dropDuplicates([key]).select(*docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, document_key("doc_id", "text"))
    found = decontaminate.find_benchmark(keyed, read_table(spark, sf_dir, "benchmark"), key)
    return decontaminate.without_found(keyed, found, key).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blocks of equally many words, each source in its target share of them.

    A block has the id of the document that gave most of its words.
    """
    mixed = mixing.mixed_blocks(docs)
    return mixed.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard and their slot in it."""
    return sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; their tables go to the checkpoint folder."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

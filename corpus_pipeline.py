"""From raw documents to a tokenised training mix.

Each stage takes (spark, docs, folder) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents. All but
the last keep the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import byte_bpe, line_dedup, mixing, simhash, toxicity
from tally.llm.queries import vocabulary_path
from tally.session import materialize
from tally.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity grammar rejects."""
    model = toxicity.train(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's boilerplate lines out of its documents, and count the characters left."""
    clean = line_dedup.drop_boilerplate(docs, dropped_col="__dropped")
    left = F.when(F.col("__dropped") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", left).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return simhash.keep_one_of_each(docs, shingle_words=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that each source comes near its target."""
    return mixing.repeat_by_mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixed documents as token ids."""
    return byte_bpe.encode(docs, byte_bpe.Codec(spark, vocabulary_path()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near-copy removal", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

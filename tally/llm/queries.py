"""The operators over whole tables, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import byte_bpe, class_model, contamination, exact_search, language_id, licenses, line_dedup, mixing, neighbor_graph, simhash, toxicity
from tally.llm.texts import id_remainder
from tally.sources.tables import load_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def vocabulary_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def closest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the ten others with the largest whole-number inner product."""
    return exact_search.exact_top_k(load_table(spark, folder, "embeddings"), lambda i: i % 100 == 0, k=10)


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from three quarters of the labelled ids."""
    docs, labels = load_table(spark, folder, "documents"), load_table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(id_remainder("doc_id", 4) != 2))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    codec = byte_bpe.Codec(spark, vocabulary_path())
    decoded = byte_bpe.decode(byte_bpe.encode(load_table(spark, folder, "documents"), codec), codec)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the component of near copies it is in."""
    found = simhash.near_duplicates(load_table(spark, folder, "documents"), shingle_words=3, radius=2)
    return found.select("doc_id", simhash.hex_fingerprint().alias("fingerprint"), "component_id")


def text_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences each document states."""
    return licenses.scan(load_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mix(load_table(spark, folder, "documents")).drop("copies")


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the ids."""
    docs = load_table(spark, folder, "documents")
    model = language_id.train(docs.where(id_remainder("doc_id", 4) != 2))
    found = language_id.predict(docs, model)
    return found.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, twenty near ones found over vector graphs."""
    return neighbor_graph.nearest_neighbors(load_table(spark, folder, "embeddings"), lambda i: i % 20 == 0, k=20)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a class-based model of six sevenths of the ids."""
    return class_model.class_scores(load_table(spark, folder, "documents"), id_remainder("doc_id", 7) == 2)


def text_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without its source's boilerplate lines, and how many lines that dropped."""
    return line_dedup.drop_boilerplate(load_table(spark, folder, "documents"), dropped_col="lines_dropped").select("doc_id", "source", "text", "lines_dropped")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, with a digest of the items' ids."""
    found = contamination.contamination(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )

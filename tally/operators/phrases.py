"""Word sequences of any length that many documents share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.session import materialize

BLOCK = 4096  # positions of a document that are looked at together


def _neighbours(places: DataFrame) -> DataFrame:
    """(doc, pos, first, rest): the ids at neighbouring positions of (doc, pos, id).

    A block of positions is one group, so a long document is spread over many
    tasks; the first place of a block is also the last of the block before.
    """
    block = F.floor(F.col("pos") / BLOCK)
    blocks = F.when(F.col("pos") % BLOCK == 0, F.array(block - 1, block)).otherwise(F.array(block))
    along = Window.partitionBy("doc", "block").orderBy("pos")
    both = places.withColumn("block", F.explode(blocks)).select(
        "doc", "pos", F.col("id").alias("first"), F.lead("id").over(along).alias("rest"), F.lead("pos").over(along).alias("next"),
        "block")
    # The copy from the next block has no place after it in this one.
    return both.where("next = pos + 1").select("doc", "pos", "first", "rest")


def shared_phrases(words: DataFrame, min_docs: int) -> DataFrame:
    """(phrase, words, docs, n): adjacent words that at least ``min_docs`` documents hold.

    ``words`` has (doc, pos, word) with positions 0, 1, 2 … in each document.
    ``n`` counts all occurrences, overlapping ones included. A phrase is left
    out if a longer one contains it and is held by as many documents; single
    words are no phrases.

    Phrases grow by one word per round: two frequent phrases at neighbouring
    positions overlap in all but one word each and form the next longer one. So
    only places where frequent phrases stand are looked at again, and the
    rounds are as many as the longest phrase has words. Frequent phrases are few
    and get numbers, which stand for them at their places.
    """

    def frequent(places: DataFrame, key: list[str]) -> DataFrame:
        per_doc = places.groupBy(*key, "doc").agg(F.count(F.lit(1)).alias("n"))
        return per_doc.groupBy(*key).agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("n")).where(F.col("docs") >= min_docs)

    number = F.monotonically_increasing_id().alias("id")
    places, key = materialize(words.select("doc", "pos", "word"), "phrase-places"), ["word"]
    found = materialize(frequent(places, key).select(number, "word", F.col("word").alias("phrase"), F.col("word").alias("last"), "docs", "n"), "phrases")
    length, out = 1, None
    while not found.isEmpty():
        here = places.join(found.select("id", *key), key).select("doc", "pos", "id")
        places, key = materialize(_neighbours(here), "phrase-places"), ["first", "rest"]
        begin = found.select(F.col("id").alias("first"), F.col("phrase").alias("begin"))
        end = found.select(F.col("id").alias("rest"), F.col("last").alias("last"))
        longer = frequent(places, key).join(begin, "first").join(end, "rest")
        longer = materialize(longer.select(number, F.concat_ws(" ", "begin", "last").alias("phrase"), "last", "docs", "n", *key), "phrases")
        if length > 1:
            parts = longer.select(F.explode(F.array("first", "rest")).alias("id"), "docs")
            whole = found.join(parts, ["id", "docs"], "left_anti").select("phrase", F.lit(length).alias("words"), "docs", "n")
            out = whole if out is None else out.unionByName(whole)
        found, length = longer, length + 1
    if out is None:
        return words.sparkSession.createDataFrame([], "phrase string, words int, docs bigint, n bigint")
    return out

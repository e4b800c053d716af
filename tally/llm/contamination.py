"""Finding benchmark passages in documents by winnowed fingerprints.

A shared passage of ``window`` words holds the same hashes of short word
runs (grams) on both sides. Winnowing keeps the smallest gram hash of every
window, so both sides keep the same one, and a join on the kept hashes
reaches every shared window. Each hit is then extended to the whole windows
that kept the hash, which are compared word for word.

Everything is built from Spark's own functions. What follows from a text is
worked out once for all its copies, and a window that many items share is
compared once.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.session import materialize

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # all ASCII but digits and letters
BROADCAST_RUNS = 1 << 20  # texts with runs of shared words that a broadcast may name, at 8 bytes each


def _words(text: Column) -> Column:
    # Splitting between words is several times as fast as extracting them.
    return F.array_remove(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), BETWEEN_WORDS), "")


def _places(first: Column | int, last: Column) -> Column:
    """The whole numbers from ``first`` to ``last``; none if that is smaller."""
    return F.when(last >= first, F.sequence(F.lit(first) if isinstance(first, int) else first, last)).otherwise(F.array().cast("array<int>"))


def _kept_hashes(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """(key, mark, first, last): ``mark`` is the smallest gram hash of the windows from ``first`` to ``last``."""
    grams = texts.select("key", F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    at = _places(0, F.size("h") - gram)
    grams = grams.select("key", F.transform(at, lambda i: F.xxhash64(*(F.get("h", i + j) for j in range(gram)))).alias("g"))
    wide = window - gram + 1
    least = F.least if wide > 1 else lambda x: x
    kept = grams.select("key", F.transform(_places(0, F.size("g") - wide), lambda i: least(*(F.get("g", i + j) for j in range(wide)))).alias("m"))
    news = F.filter(_places(0, F.size("m") - 1), lambda i: ~F.get("m", i).eqNullSafe(F.get("m", i - 1)))
    runs = kept.select("key", "m", news.alias("news"))
    run = F.transform("news", lambda first, n: F.struct(
        F.get("m", first).alias("mark"), first.alias("first"), (F.coalesce(F.get("news", n + 1), F.size("m")) - 1).alias("last")))
    return runs.select("key", F.inline(run))


def _hits_of_short_items(texts: DataFrame, short: DataFrame) -> DataFrame:
    """(key, first, last, length) of places where an item below the window length may stand.

    Such an item is looked for by its longest word, at that word's place in it.
    """
    longest = F.array_max(F.transform("words", lambda w, i: F.struct(F.length(w).alias("size"), w.alias("word"), i.alias("at"))))
    anchors = short.select(longest.alias("a"), F.size("words").alias("length")).select("a.word", "a.at", "length").distinct()
    places = texts.select("key", F.size("words").alias("n"), F.posexplode("words").alias("pos", "word")).join(anchors, "word")
    first = F.col("pos") - F.col("at")
    return places.where((first >= 0) & (first + F.col("length") <= F.col("n"))).select("key", first.alias("first"), first.alias("last"), "length")


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """(item, window): the texts of each item's windows."""
    length = F.least(F.size("words"), F.lit(window))
    at = _places(0, F.size("words") - length)
    return items.select("item", F.explode(F.transform(at, lambda i: F.array_join(F.slice("words", i + 1, length), " "))).alias("window"))


def contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 5,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """(doc_id, n_words, n_hit, spans, items): what each document shares with the items.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z
    lower-cased. A document is hit wherever ``window`` consecutive words of an
    item stand in it, or a whole item of fewer words. ``spans`` lists these
    places as (first, length) in words, overlapping ones included; ``n_hit``
    counts the words they cover, and ``items`` names the items as sorted
    strings. Texts of any length are read whole.

    Every row of ``docs`` gives a row, repeated ones too. Null texts and those
    without words are not hit, and such items hit nothing. Rows of ``items``
    with one id are one item; a null id is the item ''. Other columns of
    either table play no part, whatever their names.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.unhex(F.sha2(text, 256))
    texts = docs.select(key.alias("key"), _words(text).alias("words"))
    tests = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), _words(F.coalesce(F.col(item_text_col), F.lit(""))).alias("words"))
    tests = materialize(tests.where(F.size("words") > 0), "item-words")
    windows = materialize(_item_windows(tests, window).distinct(), "item-windows")

    marks = materialize(_kept_hashes(tests.withColumnRenamed("item", "key"), window, gram).select("mark").distinct(), "item-marks")
    hits = _kept_hashes(texts, window, gram).join(marks, "mark", "left_semi").select("key", "first", "last", F.lit(window).alias("length"))
    short = tests.where(F.size("words") < window)
    if not short.isEmpty():
        hits = hits.unionByName(_hits_of_short_items(texts, short))
    hits = materialize(hits.groupBy("key").agg(F.collect_set(F.struct("first", "last", "length")).alias("runs")), "hits")

    # The windows of the texts with hits, each compared with whole windows of items.
    # Only their hashes are broadcast: lists of places take little room in a file, but much in the driver.
    near = docs.select(key.alias("key"), text.alias("text"))
    if hits.count() <= BROADCAST_RUNS:
        near = near.withColumn("h", F.xxhash64("key")).join(F.broadcast(hits.select(F.xxhash64("key").alias("h"))), "h", "left_semi")
    near = near.select("key", "text").dropDuplicates(["key"]).join(hits.hint("merge"), "key")
    near = near.select("key", "runs", _words(F.col("text")).alias("words"))
    cut = F.flatten(F.transform("runs", lambda r: F.transform(F.sequence(r["first"], r["last"]), lambda i: F.struct(
        i.alias("first"), r["length"].alias("length"), F.array_join(F.slice("words", i + 1, r["length"]), " ").alias("window")))))
    found = near.select("key", F.inline(cut)).join(windows.select("window").distinct(), "window", "left_semi")
    mark = F.unhex(F.md5("window"))
    found = found.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("first", "length"))).alias("spans"), F.sort_array(F.collect_set(mark)).alias("windows"))
    found = materialize(found.withColumn("shared", F.unhex(F.sha2(F.array_join(F.transform("windows", F.hex), ""), 256))), "found-windows")

    # Texts that share the same windows share their list of items.
    lists = found.groupBy("shared").agg(F.any_value("windows").alias("windows")).select("shared", F.explode("windows").alias("mark"))
    lists = lists.join(windows.select(mark.alias("mark"), "item"), "mark").groupBy("shared").agg(F.sort_array(F.collect_set("item")).alias("items"))
    results = materialize(found.hint("merge").join(lists, "shared").select("key", _covered(F.col("spans")).alias("n_hit"), "spans", "items"), "contaminated-texts")

    rows = docs.select(F.col(id_col).alias("doc_id"), key.alias("key"), F.size(F.array_remove(F.split(text, BETWEEN_WORDS), "")).cast("bigint").alias("n_words"))
    return rows.join(results.hint("merge"), "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<first:int,length:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _covered(spans: Column) -> Column:
    """How many words sorted spans cover."""
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def add(seen: Column, span: Column) -> Column:
        end = F.greatest(seen["end"], span["first"] + span["length"])
        return F.struct((seen["n"] + end - F.greatest(seen["end"], span["first"])).alias("n"), end.alias("end"))

    return F.aggregate(spans, none, add, lambda seen: seen["n"])

"""Word streams: splitting, positions across lines, counts and runs.

A document's words form one stream. When a document arrives as many
lines, the position of a word is the number of words on earlier lines
plus its place in its own line. Running sums over a whole document
would put a long document in one task, so positions are computed in two
levels: word totals per block of ``block_lines`` consecutive lines get a
running sum per document (one row per block), and each line adds the
running sum inside its own block (at most ``block_lines`` rows per
window partition).

Runs of adjacent equal words use the same idea on word positions:
the words of each block of ``block_words`` positions are gathered into
one row and their runs found there with array functions; only the first
run of a block can continue the last run of the block before it, which
is settled over one summary row per block. When a whole stream is one
row (a document stored whole), its runs are found inside the row with
no shuffle at all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.text import words_of
from tally.session import materialize


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_words(df: DataFrame, text: Column | str, keep: Sequence[str] = (), pos: str = "pos", word: str = "word") -> DataFrame:
    """One row per word of ``text`` with its 0-based position in that text.

    Words are maximal runs of characters other than space, tab and
    newline. Blank or null text gives no rows.
    """
    return df.select(*keep, F.posexplode(words_of(text)).alias(pos, word)).withColumn(pos, F.col(pos).cast("bigint"))


def word_stream(
    lines: DataFrame,
    doc: str,
    line_no: str,
    text: Column | str,
    tiebreak: str | None = None,
    block_lines: int = 4096,
) -> DataFrame:
    """(doc, pos, word) for documents stored one line per row.

    Lines are read in ``line_no`` order (then ``tiebreak`` for repeated
    line numbers); ``pos`` runs 0, 1, 2… over the whole document.
    """
    order = [line_no] + ([tiebreak] if tiebreak else [])
    per_line = lines.select(doc, *order, words_of(text).alias("__w")).withColumn("__nw", F.size("__w"))
    per_line = per_line.withColumn("__blk", F.floor(F.col(line_no) / F.lit(block_lines)))
    blocks = per_line.groupBy(doc, "__blk").agg(F.sum("__nw").alias("__bw"))
    before_block = Window.partitionBy(doc).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(doc, "__blk", F.coalesce(F.sum("__bw").over(before_block), F.lit(0)).alias("__boff"))
    before_line = Window.partitionBy(doc, "__blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    per_line = per_line.where(F.col("__nw") > 0).withColumn(
        "__loff", F.coalesce(F.sum("__nw").over(before_line), F.lit(0))
    )
    located = per_line.join(blocks, [doc, "__blk"])
    return located.select(
        doc,
        F.posexplode("__w").alias("__i", "word"),
        "__boff",
        "__loff",
    ).select(doc, (F.col("__boff") + F.col("__loff") + F.col("__i")).cast("bigint").alias("pos"), "word")


def word_count(words: DataFrame, word: str = "word", by: Sequence[str] = (), n: str = "n") -> DataFrame:
    """Occurrences of each distinct word (per group of ``by``); exact string match."""
    return words.groupBy(*by, word).agg(F.count(F.lit(1)).alias(n))


def top_words(counts: DataFrame, k: int, word: str = "word", n: str = "n") -> DataFrame:
    """The k most frequent words, ties broken by word in binary order.

    Each task keeps its own top k and one task merges them, so only
    k rows per task move.
    """
    top = counts.orderBy(F.col(n).desc(), F.col(word).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(n).desc(), F.col(word).asc()))
    return top.select(rank.cast("int").alias("rank"), word, n)


def runs_in_array(words: Column, key: Callable[[Column], Column] | None = None) -> Column:
    """Array of (word, start_pos, n) runs of adjacent equal words in ``words``.

    Computed inside the row with array functions, each lambda touching
    only its own elements (a lambda that referred to a whole array would
    re-evaluate it per element): break flags compare the keys with the
    keys shifted by one, the starts are the flagged positions, and each
    run ends where the next one starts. ``key`` maps a word to what is
    compared (default: the word itself); a run reports its first word.
    """
    size = F.size(words)
    keys = F.transform(words, key) if key is not None else words
    shifted = F.concat(F.array(F.lit(None).cast("string")), F.slice(keys, 1, F.greatest(size - 1, F.lit(0))))
    breaks = F.zip_with(keys, shifted, lambda a, b: ~a.eqNullSafe(b))
    flagged = F.transform(
        F.zip_with(words, breaks, lambda w, b: F.struct(w.alias("word"), b.alias("brk"))),
        lambda e, i: F.struct(e["word"].alias("word"), e["brk"].alias("brk"), i.alias("idx")),
    )
    firsts = F.filter(flagged, lambda e: e["brk"])
    starts = F.transform(firsts, lambda e: e["idx"])
    ends = F.concat(F.slice(starts, 2, F.greatest(F.size(starts) - 1, F.lit(0))), F.array(size))
    runs = F.zip_with(
        firsts,
        ends,
        lambda e, end: F.struct(
            e["word"].alias("word"), e["idx"].cast("bigint").alias("start_pos"), (end - e["idx"]).cast("bigint").alias("n")
        ),
    )
    return F.when(size > 0, runs).otherwise(F.array().cast("array<struct<word:string,start_pos:bigint,n:bigint>>"))


def count_runs_per_row(df: DataFrame, text: Column | str, keep: Sequence[str] = (),
                       key: Callable[[Column], Column] | None = None) -> DataFrame:
    """Runs of adjacent equal words of each row's ``text``: (keep…, word, start_pos, n).

    For inputs that hold a whole word stream per row: no shuffle, no sort.
    """
    staged = df.select(*keep, words_of(text).alias("__words"))
    return staged.select(*keep, F.inline(runs_in_array(F.col("__words"), key)))


def _block_runs(items: Column, keyed: bool) -> Column:
    """Runs of an array of (p, w[, k]) sorted by gap-free positions p.

    Returns (word[, k], start, n) structs; ``k`` is carried only when it
    differs from the word (``keyed``). Every lambda touches only its own
    elements, so the work is linear in the block.
    """
    kf = "k" if keyed else "w"
    size = F.size(items)
    keys = F.transform(items, lambda e: e[kf])
    shifted = F.concat(F.array(F.lit(None).cast("string")), F.slice(keys, 1, F.greatest(size - 1, F.lit(0))))
    breaks = F.zip_with(keys, shifted, lambda a, b: ~a.eqNullSafe(b))
    firsts = F.filter(F.zip_with(items, breaks, lambda e, b: F.struct(e.alias("e"), b.alias("b"))), lambda x: x["b"])
    starts = F.transform(firsts, lambda x: x["e"]["p"])
    stop = F.element_at(items, -1)["p"] + 1
    ends = F.concat(F.slice(starts, 2, F.greatest(F.size(starts) - 1, F.lit(0))), F.array(stop))

    def run(x: Column, end: Column) -> Column:
        fields = [x["e"]["w"].alias("word")]
        if keyed:
            fields.append(x["e"]["k"].alias("k"))
        return F.struct(*fields, x["e"]["p"].alias("start"), (end - x["e"]["p"]).alias("n"))

    return F.zip_with(firsts, ends, run)


def count_runs(
    words: DataFrame,
    by: Sequence[str],
    pos: str = "pos",
    word: str = "word",
    key: Column | None = None,
    block_words: int = 4096,
) -> DataFrame:
    """Runs of adjacent equal words: (by…, word, start_pos, n).

    ``pos`` must be gap-free within each group of ``by``. Adjacent words
    are equal when their ``key`` is (default: the word itself); the word
    reported for a run is its first. 'a a b a' gives (a, 0, 2), (b, 2, 1),
    (a, 3, 1).

    Words are gathered into blocks of ``block_words`` positions (one
    shuffle; a block is one row) and runs are found inside each block
    with array functions. The blocks are written once to the session's
    checkpoint folder, since two results read them: runs inside a block
    are complete as found, and only each block's first and last run take
    part in stitching runs across block boundaries, which works on one
    summary row per block.
    """
    by = list(by)
    keyed = key is not None
    cols = [F.col(pos).cast("bigint").alias("p"), F.col(word).alias("w")]
    if keyed:
        cols.append(key.cast("string").alias("k"))
    w = words.select(*by, *cols)
    item = F.struct("p", "w", "k") if keyed else F.struct("p", "w")
    blocks = w.groupBy(*by, F.floor(F.col("p") / F.lit(block_words)).alias("__blk")).agg(
        F.array_sort(F.collect_list(item)).alias("__items")
    )
    blocks = blocks.select(*by, "__blk", _block_runs(F.col("__items"), keyed).alias("__runs"))
    kf = "k" if keyed else "word"
    blocks = materialize(blocks.select(*by, "__blk", F.size("__runs").alias("__nruns"), "__runs"), "runs")

    # One summary row per block settles which first runs continue the
    # previous block's last run, through blocks made of a single run.
    seq = Window.partitionBy(*by).orderBy("__blk")
    summary = blocks.select(
        *by,
        "__blk",
        "__nruns",
        F.element_at("__runs", 1).alias("__first"),
        F.element_at("__runs", -1).alias("__last"),
    )
    prev_last = F.lag("__last").over(seq)
    joins_prev = F.coalesce(
        (F.col("__first")[kf] == prev_last[kf]) & (F.lag("__blk").over(seq) == F.col("__blk") - 1), F.lit(False)
    )
    prev_single = F.coalesce(F.lag("__nruns").over(seq) == 1, F.lit(False))
    summary = summary.select(
        *by,
        "__nruns",
        "__first",
        "__last",
        (~(joins_prev & prev_single)).cast("int").alias("__head"),
        F.when(joins_prev, prev_last["start"]).otherwise(F.col("__first.start")).alias("__anchor"),
        "__blk",
    )
    summary = summary.withColumn(
        "__chain", F.sum("__head").over(seq.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    summary = summary.withColumn("__gfirst", F.min("__anchor").over(Window.partitionBy(*by, "__chain")))

    # Edge runs (first and last of each block) are merged by global start.
    first = summary.select(*by, F.col("__gfirst").alias("__g"), F.col("__first").alias("__r"))
    last = summary.where(F.col("__nruns") > 1).select(*by, F.col("__last.start").alias("__g"), F.col("__last").alias("__r"))
    edges = first.unionByName(last).groupBy(*by, "__g").agg(
        F.min_by(F.col("__r.word"), F.col("__r.start")).alias(word),
        F.sum(F.col("__r.n")).cast("bigint").alias("n"),
    ).select(*by, word, F.col("__g").cast("bigint").alias("start_pos"), "n")

    # Runs strictly inside a block are complete as found.
    interior = blocks.where(F.col("__nruns") > 2).select(
        *by, F.inline(F.slice("__runs", 2, F.col("__nruns") - 2))
    ).select(*by, F.col("word").alias(word), F.col("start").cast("bigint").alias("start_pos"), F.col("n").cast("bigint"))
    return interior.unionByName(edges)

"""Grouping spelling variants by search schemes over two-way FM-indexes.

Words that differ by one insertion, deletion or replacement agree in the
first or in the second half. So each word is looked up twice: one half has to
match exactly, and the search then goes on across the other half with one
error allowed. An FM-index of the delimited vocabulary does that from right
to left, by narrowing an interval of suffix ranks letter by letter; an index
of the reversed words does it from left to right.

Near words also share their first or last few letters, so the vocabulary is
dealt out by these. Each shard has an index of its own. Words with the same
letters that are too many for one index are held in several parts, and each
is looked up in all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"
PART_WORDS = 1 << 16  # words in an index, about
_LOOKED_UP = 1 << 13  # words looked up at a time
_END, _MARK = 0, 1  # codes of the end of the text and of the delimiter


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) of the runs of letters, with A-Z lower-cased, that are long and frequent enough."""
    runs = docs.select(F.explode(F.split(F.col(text_col), f"[^{LETTERS}]+")).alias("run")).where(F.length("run") >= min_length)
    words = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    words = words.groupBy(F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= min_count)


def _suffix_order(codes: np.ndarray) -> np.ndarray:
    """Where the suffixes start, in sorted order; found by doubling the compared length."""
    rank, step = codes.astype(np.int64), 1
    while True:
        key = rank * (int(rank.max()) + 2)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        ranks = np.cumsum(np.concatenate(([0], np.diff(key[order]) != 0)))
        if ranks[-1] == len(codes) - 1:
            return order
        rank = np.empty_like(rank)
        rank[order] = ranks
        step *= 2


class WordIndex:
    """An FM-index of distinct words, each between delimiters."""

    def __init__(self, words: list[str]) -> None:
        chars = np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le"), np.uint32)
        self.letters = np.unique(chars)[1:]
        codes = np.append(np.searchsorted(self.letters, chars, "right") + _MARK, _END)
        order = _suffix_order(codes)
        before = codes[order - 1]
        self.size = len(codes) + 1
        self.before = before
        # Sorted (letter, rank) pairs: the place of a pair is the rank of the suffix it leads to.
        self.steps = np.sort(before * self.size + np.arange(len(codes)))
        self.word_at = (np.cumsum(codes == _MARK) - 1)[order]

    def codes(self, words: list[str]) -> np.ndarray:
        """The joined letters of ``words``; -1 for letters that no indexed word has."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        at = np.searchsorted(self.letters, chars)
        known = self.letters[np.minimum(at, len(self.letters) - 1)] == chars
        return np.where(known, at + _MARK + 1, -1)

    def extend(self, letter: np.ndarray | int, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter on the left; empty where nothing matches."""
        return np.searchsorted(self.steps, letter * self.size + lo), np.searchsorted(self.steps, letter * self.size + hi)

    def branches(self, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, letter) of every letter that stands before some suffix of an interval."""
        sizes, n = hi - lo, len(self.letters)
        narrow, wide = np.flatnonzero(sizes <= n), np.flatnonzero(sizes > n)
        of = np.repeat(narrow, sizes[narrow])
        nth = np.arange(len(of)) - np.repeat(np.cumsum(sizes[narrow]) - sizes[narrow], sizes[narrow])
        seen = np.unique(of * self.size + self.before[lo[of] + nth])
        of = np.concatenate((seen // self.size, np.repeat(wide, n)))
        letter = np.concatenate((seen % self.size, np.tile(np.arange(n) + _MARK + 1, len(wide))))
        return of[letter > _MARK], letter[letter > _MARK]

    def one_error_away(self, words: list[str], exact: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(place in ``words``, place in the index) of near pairs whose last ``exact`` letters agree.

        A pair can come up more than once. All words move on letter by letter
        together; their states are intervals with no error yet, or one.
        """
        codes, lengths = self.codes(words), np.array([len(w) for w in words])
        ends = np.cumsum(lengths)
        word = np.arange(len(words))
        lo, hi = (np.full(len(words), x) for x in self.extend(_MARK, np.array(0), np.array(self.size - 1)))
        changed = np.zeros(len(words), bool)
        for done in range(int(lengths.max()) + 1):
            free = np.flatnonzero(~changed & (done >= exact[word]))
            of, letter = self.branches(lo[free], hi[free])
            of = free[of]
            new_lo, new_hi = self.extend(letter, lo[of], hi[of])
            live = new_lo < new_hi
            of, letter, new_lo, new_hi = of[live], letter[live], new_lo[live], new_hi[live]
            more = done < lengths[word]
            left = codes[np.where(more, ends[word] - 1 - done, 0)]
            replaced = more[of] & (letter != left[of])
            skipped = free[more[free]]
            next_word = [word[of[replaced]], word[skipped]]
            next_lo, next_hi = [new_lo[replaced], lo[skipped]], [new_hi[replaced], hi[skipped]]
            # An additional letter leaves as many letters of the word to match as before.
            left, more = np.concatenate((left, left[of])), np.concatenate((more, more[of]))
            word, lo, hi = np.concatenate((word, word[of])), np.concatenate((lo, new_lo)), np.concatenate((hi, new_hi))
            changed = np.concatenate((changed, np.ones(len(of), bool)))

            whole = np.flatnonzero(~more & changed)
            first, last = self.extend(_MARK, lo[whole], hi[whole])
            yield word[whole[first < last]], self.word_at[first[first < last]]

            more = np.flatnonzero(more & (left > 0))
            new_lo, new_hi = self.extend(left[more], lo[more], hi[more])
            live = new_lo < new_hi
            word = np.concatenate((word[more[live]], *next_word))
            lo, hi = np.concatenate((new_lo[live], *next_lo)), np.concatenate((new_hi[live], *next_hi))
            changed = np.concatenate((changed[more[live]], np.ones(len(word) - live.sum(), bool)))
            if not len(word):
                return


def _near_in_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """(word, near, near_n) of the looked-up rows and the held ones."""
    forward = rows["side"].iloc[0] == "start"
    held = rows[rows["held"]]
    out = [pd.DataFrame({"word": [], "near": [], "near_n": []})]
    if len(held):
        index = WordIndex([w[::-1] for w in held["word"]] if forward else held["word"].tolist())
        near, near_n, all_words = held["word"].to_numpy(), held["n"].to_numpy(), rows["word"].to_numpy()
        for at in range(0, len(all_words), _LOOKED_UP):
            words = all_words[at : at + _LOOKED_UP]
            half = np.array([len(w) // 2 if forward else len(w) - len(w) // 2 for w in words])
            for asked, found in index.one_error_away([w[::-1] for w in words] if forward else words.tolist(), half):
                out.append(pd.DataFrame({"word": words[asked], "near": near[found], "near_n": near_n[found]}))
    return pd.concat(out).drop_duplicates(["word", "near"]).astype({"near_n": "int64"})


def near_words(words: DataFrame, min_length: int = 6) -> DataFrame:
    """(word, near, near_n) of all pairs of ``words`` (word, n) that are one edit apart, both ways.

    An edit inserts, deletes or replaces one character. Words are distinct and
    have at least ``min_length`` characters, 2 or more.
    """
    edge = min_length // 2  # a half has no fewer letters
    sides = F.array(F.struct(F.lit("start").alias("side"), F.substring("word", 1, edge).alias("letters")),
                    F.struct(F.lit("end").alias("side"), F.right("word", F.lit(edge)).alias("letters")))
    dealt = words.select("word", "n", F.inline(sides))
    shards = max(1, -(-2 * words.count() // PART_WORDS))
    sizes = dealt.groupBy("side", "letters").agg(F.ceil(F.count(F.lit(1)) / PART_WORDS).cast("int").alias("parts"))
    large = materialize(sizes.where("parts > 1"), "large-letter-groups")
    dealt = dealt.join(large, ["side", "letters"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("side", "part", F.pmod(F.xxhash64("letters"), F.lit(shards)).alias("shard"), "word", "n",
                         (F.pmod(F.xxhash64("word"), F.col("parts")) == F.col("part")).alias("held"))
    found = dealt.groupBy("side", "shard", "part").applyInPandas(_near_in_shard, "word string, near string, near_n bigint")
    return found.distinct()


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every long and frequent word.

    Words are whole runs of the letters A to Z, with or without accents, of
    ``min_length`` letters and ``min_count`` occurrences or more; only A-Z are
    lower-cased. A word's ``form`` is the most frequent word one edit away, the
    first in code-point order among equals, if that occurs at least ``ratio``
    times as often; else null. ``root`` is where following the forms ends, the
    word itself without a form. ``n_near`` counts all words one edit away.

    Texts of any length are read whole. Null and empty texts have no words, an
    empty table gives no rows, repeated rows count each time, and further
    columns play no part.
    """
    words = materialize(word_counts(docs, text_col, min_length, min_count), "frequent-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words, min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    formed = F.coalesce(-F.col("best.less") >= ratio * F.col("n"), F.lit(False))
    words = materialize(words.join(near, "word", "left").select(
        "word", F.when(formed, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(formed, -F.col("best.less")).alias("form_n")), "word-forms")

    # Forms are ever more frequent, so chains are short; each round doubles the steps taken.
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

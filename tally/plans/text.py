"""Text jobs over documents stored one line per row (text_lines) and
over whole documents (the documents table).

Words are maximal runs of characters other than space, tab and
newline; they compare as exact strings. For line tables, one trailing
CR is dropped from each line first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.text import awk_compare_key, words_of
from tally.operators.histograms import histogram, spread_join
from tally.operators.ordering import sorted_positions
from tally.operators import words as wordops
from tally.operators.phrases import shared_phrases
from tally.operators.words import count_runs, split_words, word_count, word_stream
from tally.session import materialize
from tally.sources.tables import load_table, text_of_lines
from tally.sources.writers import check_not_input, pairs_line, write_lines, write_pairs, write_sorted


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return text_of_lines(load_table(spark, folder, "text_lines"))


def line_words(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word of every line, without positions (no ordering work)."""
    return lines.select(*keep, F.explode(words_of("text")).alias("word"))


def doc_word_stream(lines: DataFrame) -> DataFrame:
    """(doc, pos, word): each document's words in reading order."""
    return word_stream(lines, "doc", "line_no", "text", tiebreak="line_id")


def text_line_read(spark: SparkSession, folder: str) -> DataFrame:
    """The text lines without their line ends."""
    return _lines(spark, folder)


def split_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word with its 0-based position in its document."""
    return doc_word_stream(_lines(spark, folder))


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus word counts over all text lines."""
    return word_count(line_words(_lines(spark, folder)))


def word_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of adjacent equal words in each document's word stream."""
    return count_runs(doc_word_stream(_lines(spark, folder)), by=["doc"])


def doc_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies inside each document."""
    return word_count(line_words(_lines(spark, folder), ("doc",)), by=["doc"]).select("doc", "word", "n")


def keywords(lines: DataFrame, limit: int = 10) -> DataFrame:
    """doc, rank, word, n, score: the ``limit`` most characteristic words of each document.

    A word's score is n · ln(D / df) for its n occurrences in the document, D
    documents and df documents that hold it; words found everywhere are left
    out. Scores equal to six decimals rank by word.
    """
    counts = materialize(word_count(line_words(lines, ("doc",)), by=["doc"]), "doc-words")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    total = lines.select("doc").distinct().agg(F.count(F.lit(1)).alias("docs"))  # one row
    rare = spread.crossJoin(F.broadcast(total)).where("df < docs").select(
        "word", F.ln(F.col("docs") / F.col("df")).alias("weight"))
    scored = spread_join(counts, rare, ["word"]).withColumn("score", F.col("n") * F.col("weight"))
    best = Window.partitionBy("doc").orderBy(F.round("score", 6).desc(), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit).select(
        "doc", "rank", "word", "n", "score")


def doc_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """What each document is about: its ten most characteristic words."""
    return keywords(_lines(spark, folder))


def sorted_count_lines(counts: DataFrame, sep: str = " ") -> DataFrame:
    """(pos, line) with line = word<sep>n, in binary word order."""
    lines = counts.select("word", pairs_line("word", "n", sep).alias("line"))
    return sorted_positions(lines, [F.col("word")]).select("pos", "line")


def word_count_sorted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus word counts as word<SPACE>count lines in sorted word order."""
    return sorted_count_lines(word_count(line_words(_lines(spark, folder))))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent words of the corpus."""
    return wordops.top_words(word_count(line_words(_lines(spark, folder))), 100)


def recurring_phrases(lines: DataFrame, share: int = 10) -> DataFrame:
    """phrase, words, docs, n: word sequences that a ``share``-th of the documents hold, and at least 2.

    ``lines`` has (line_id, doc, line_no, text); phrases go on across line ends,
    and documents without words count as documents.
    """
    names = lines.select("doc").distinct()
    numbers = materialize(names.select("doc", F.monotonically_increasing_id().alias("number")), "doc-numbers")
    # A number per word takes less room than a document's name.
    numbered = lines.join(numbers, "doc").drop("doc").withColumnRenamed("number", "doc")
    return shared_phrases(doc_word_stream(numbered), max(2, -(-numbers.count() // share)))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of any length that recur in a tenth of all documents."""
    return recurring_phrases(_lines(spark, folder))


def words_per_doc_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """10-bar histogram of words per document (documents without words count 0)."""
    per_doc = _lines(spark, folder).groupBy("doc").agg(F.sum(F.size(words_of("text"))).alias("words"))
    return histogram(per_doc, "words", 10)


def documents_split_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word of each shared document with its position."""
    return split_words(load_table(spark, folder, "documents", spread=True), "text", keep=("doc_id",))


def documents_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus word counts over the shared documents."""
    return document_word_counts(load_table(spark, folder, "documents", spread=True))


def documents_count_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of adjacent equal words in each shared document."""
    return wordops.count_runs_per_row(load_table(spark, folder, "documents", spread=True), "text", keep=("doc_id",))


def document_word_counts(documents: DataFrame) -> DataFrame:
    """word and n over the whole texts of ``documents``."""
    return word_count(documents.select(F.explode(words_of("text")).alias("word")))


def documents_word_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus word counts of the shared documents as word<TAB>count lines."""
    counts = document_word_counts(load_table(spark, folder, "documents", spread=True))
    return counts.select(pairs_line("word", "n", "\t").alias("line"))


def run_document_word_count(documents: DataFrame, out_dir: str) -> None:
    """Write one word<TAB>n line per distinct word of ``documents``, replacing ``out_dir``."""
    check_not_input(documents, out_dir)
    write_pairs(document_word_counts(documents), "word", "n", out_dir)


def run_word_count(text_lines: DataFrame, out_dir: str) -> None:
    """Write one word<SPACE>n line per distinct word, replacing ``out_dir``."""
    counts = word_count(line_words(text_of_lines(text_lines)))
    write_lines(counts.select(pairs_line("word", "n", " ").alias("value")), out_dir, text_lines)


def run_word_count_sorted(text_lines: DataFrame, out_dir: str) -> None:
    """Write word<SPACE>n lines in binary word order to one text file."""
    write_sorted(word_count(line_words(text_of_lines(text_lines))), "word", "n", out_dir, sep=" ")


def run_word_runs(text_lines: DataFrame, out_dir: str) -> None:
    """Write one word<SPACE>n line per run, each document in stream order.

    Runs are range-partitioned on (doc, start_pos) and sorted, so a
    document's lines are in order across its files (in name order) and a
    long document still spreads over several tasks.
    """
    check_not_input(text_lines, out_dir)
    runs = count_runs(doc_word_stream(text_of_lines(text_lines)), by=["doc"])
    (
        runs.repartitionByRange("doc", "start_pos").sortWithinPartitions("doc", "start_pos")
        .select("doc", pairs_line("word", "n", " ").alias("line"))
        .write.mode("overwrite").partitionBy("doc").text(out_dir)
    )


def awk_word_runs(lines: DataFrame) -> DataFrame:
    """The counting script's result on each document's word stream.

    Lines are used as stored (a trailing CR stays on the last word, as a
    script reading the raw file would see it). Adjacent words are equal
    under awk rules: numeric-looking words compare as numbers ('1'
    equals '1.0'), others as strings; a run reports its first word. A
    document without words prints an empty word with count 1, as the
    script does on empty input.
    """
    raw = lines.select("line_id", "doc", "line_no", F.col("line").alias("text"))
    stream = word_stream(raw, "doc", "line_no", "text", tiebreak="line_id")
    runs = count_runs(stream, by=["doc"], key=awk_compare_key("word"))
    docs = raw.select("doc").distinct()
    empty = docs.join(runs.select("doc").distinct(), "doc", "left_anti").select(
        "doc", F.lit("").alias("word"), F.lit(0).cast("bigint").alias("start_pos"), F.lit(1).cast("bigint").alias("n")
    )
    return runs.unionByName(empty)


def legacy_awk_word_counter(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per document as the legacy counting script computes them."""
    return awk_word_runs(load_table(spark, folder, "text_lines"))


# ------------------------------------------------------------ DuckDB SQL
# Statements of what the queries above return, over the tables registered
# as views under their own names.

LINE_WORDS_SQL = r"""
tl AS (SELECT line_id, doc, line_no, regexp_replace(line, '\r$', '') AS text FROM text_lines),
lw AS (SELECT *, regexp_extract_all(text, '[^ \t\n]+') AS ws FROM tl),
lo AS (SELECT *, coalesce(sum(len(ws)) OVER (PARTITION BY doc ORDER BY line_no, line_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM lw),
words AS (SELECT doc, (off + i - 1)::BIGINT AS pos, ws[i] AS word
          FROM (SELECT *, unnest(range(1, len(ws) + 1)) AS i FROM lo WHERE len(ws) > 0))"""
DOC_WORDS_SQL = r"""
dw AS (SELECT doc_id, regexp_extract_all(text, '[^ \t\n]+') AS ws FROM documents WHERE text IS NOT NULL),
words AS (SELECT doc_id, (i - 1)::BIGINT AS pos, ws[i] AS word
          FROM (SELECT *, unnest(range(1, len(ws) + 1)) AS i FROM dw WHERE len(ws) > 0))"""


def _runs(words_cte: str, doc: str) -> str:
    return f"""WITH {words_cte},
brk AS (SELECT *, (word IS DISTINCT FROM lag(word) OVER (PARTITION BY {doc} ORDER BY pos))::INT AS b FROM words),
grp AS (SELECT *, sum(b) OVER (PARTITION BY {doc} ORDER BY pos) AS g FROM brk)
SELECT {doc}, min(word) AS word, min(pos)::BIGINT AS start_pos, count(*) AS n FROM grp GROUP BY {doc}, g"""


ORACLE_SQL = {
    "text_line_read": r"SELECT line_id, doc, line_no, regexp_replace(line, '\r$', '') AS text FROM text_lines",
    "split_text_lines": f"WITH {LINE_WORDS_SQL} SELECT doc, pos, word FROM words",
    "word_count_job": f"WITH {LINE_WORDS_SQL} SELECT word, count(*) AS n FROM words GROUP BY word",
    "doc_word_counts": f"WITH {LINE_WORDS_SQL} SELECT doc, word, count(*) AS n FROM words GROUP BY doc, word",
    "doc_keywords": f"""WITH {LINE_WORDS_SQL},
c AS (SELECT doc, word, count(*) AS n FROM words GROUP BY doc, word),
df AS (SELECT word, count(*) AS df FROM c GROUP BY word),
s AS (SELECT doc, word, n, n * ln((SELECT count(DISTINCT doc) FROM tl) / df) AS score
      FROM c JOIN df USING (word) WHERE df < (SELECT count(DISTINCT doc) FROM tl)),
r AS (SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY round(score, 6) DESC, word)::INTEGER AS rank, word, n, score
      FROM s)
SELECT * FROM r WHERE rank <= 10""",
    "word_runs_job": _runs(LINE_WORDS_SQL, "doc"),
    "word_count_sorted_lines": f"""WITH {LINE_WORDS_SQL},
c AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT (row_number() OVER (ORDER BY word) - 1)::BIGINT AS pos, word || ' ' || n AS line FROM c""",
    "top_words": f"""WITH {LINE_WORDS_SQL},
c AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank, word, n FROM c ORDER BY rank LIMIT 100""",
    "words_per_doc_histogram": f"""WITH {LINE_WORDS_SQL},
d AS (SELECT doc, sum(len(ws))::DOUBLE AS x FROM lw GROUP BY doc),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM d)
SELECT least(CASE WHEN x = hi THEN 9 ELSE floor((x - lo) * 10 / (hi - lo)) END, 9)::BIGINT AS bar, count(*) AS n
FROM d, b GROUP BY 1""",
    "documents_split_words": f"WITH {DOC_WORDS_SQL} SELECT doc_id, pos, word FROM words",
    "documents_word_count": f"WITH {DOC_WORDS_SQL} SELECT word, count(*) AS n FROM words GROUP BY word",
    "documents_count_runs": _runs(DOC_WORDS_SQL, "doc_id"),
    "documents_word_lines": f"WITH {DOC_WORDS_SQL} SELECT word || chr(9) || count(*) AS line FROM words GROUP BY word",
}

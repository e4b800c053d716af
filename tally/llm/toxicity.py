"""Toxicity of whole texts by a weighted finite-state pattern grammar.

Words are read as symbols (insult, threat, target, negation, reported
speech, other). Small transducers, composed one after the other, rewrite
the symbols of a clause: negation and reported speech weaken an insult or
a threat in their scope, a target near it makes it aimed. The clause's
matches then give its weight, and a text's score is the chance that at
least one of its clauses is toxic.

The insults are stems with their evidence, learned from labelled texts;
the other word classes are closed lists.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.simhash import shingle_hashes
from tally.llm.texts import portions, strings, utf8
from tally.session import materialize

MAX_LABELLED = 20_000
_STEM_LENGTHS = range(4, 9)
_RULED_OUT = 12.0  # log likelihood ratio above which chance is ruled out for some 100,000 stems
_NO_SHINGLE = (1 << 64) - 1
_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE = re.compile(r"[^.!?;:\n]+")

# Word classes of the grammar in English, German, French and Spanish. The
# insults are common ones to start from; training adds others.
INSULTS = "idiot moron imbecile stupid loser clown scum trash pathetic worthless disgusting scumbag dumbass idioten trottel dummkopf abschaum connard imbécile crétin idiota imbécil estúpido"
KNOWN_CHANCE = 0.28  # toxic if aimed at somebody, not on its own
KNOWN_TEXTS = 10  # labelled texts that weigh as much as what is known at the start
THREATS = "kill murder hurt destroy strangle stab töten ermorden umbringen verprügeln erstechen tuer assassiner frapper détruire poignarder matar asesinar golpear destruir apuñalar"
# Whom words are aimed at. Subjects are the target of insults alone, objects of
# threats too, wherever they stand; other forms are objects after the threat.
SUBJECTS = "your yours he she they du ihr tu il elle ils elles tú él ella ellos ellas"
OBJECTS = "dich dir euch ihn te toi os"
EITHER = "you him her them sie vous vosotros usted ustedes"
NEGATIONS = "not no never neither nor nicht kein keine nie niemals pas jamais aucun aucune nunca jamás tampoco"
REPORTS = "said says wrote called quoted sagte schrieb nannte zitierte dit écrit appelé cité dijo escribió llamó citó"

# Symbols: an insult or threat in capitals counts in full, in small letters weakened.
INSULT, AIMED, WEAK, THREAT, THREAT_AIMED, WEAK_THREAT = "I", "A", "i", "T", "K", "t"
SUBJECT, OBJECT, TARGET, NEGATION, REPORT, OTHER = "s", "o", "y", "n", "r", "."
FACTOR = {INSULT: 1.0, AIMED: 1.2, WEAK: 0.4, THREAT: 0.0, THREAT_AIMED: 1.0, WEAK_THREAT: 0.0}
THREAT_CHANCE = 0.6


@dataclass(frozen=True)
class Transducer:
    """States are whole numbers, 0 at the start of a clause.

    ``enter`` maps a symbol to the state it opens. In an open state,
    ``rewrite`` maps symbols to what is written for them; each further
    symbol counts the state down by one, so it is also the reach in words.
    """

    enter: dict[str, int]
    rewrite: dict[str, str]
    backwards: bool = False

    def __call__(self, symbols: str) -> str:
        state, out = 0, []
        for s in reversed(symbols) if self.backwards else symbols:
            out.append(self.rewrite.get(s, s) if state else s)
            state = self.enter.get(s, max(0, state - 1))
        return "".join(reversed(out) if self.backwards else out)


_AIM, _AIM_THREAT = {INSULT: AIMED}, {THREAT: THREAT_AIMED}
_ANYBODY = {SUBJECT: 3, OBJECT: 3, TARGET: 3}
_WEAKEN = {INSULT: WEAK, THREAT: WEAK_THREAT}
GRAMMAR = (
    Transducer({NEGATION: 3}, _WEAKEN),
    Transducer({REPORT: 12}, _WEAKEN),
    Transducer(_ANYBODY, _AIM),
    Transducer(_ANYBODY, _AIM, backwards=True),
    Transducer({OBJECT: 5}, _AIM_THREAT),
    Transducer({OBJECT: 3, TARGET: 3}, _AIM_THREAT, backwards=True),
)


@dataclass(frozen=True)
class ToxicityModel:
    """Insult stems with the chance that a plain clause holding one is toxic."""

    stems: dict[str, float]
    words: dict[str, str] = field(default_factory=lambda: {
        w: s for s, text in ((THREAT, THREATS), (SUBJECT, SUBJECTS), (OBJECT, OBJECTS), (TARGET, EITHER), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in text.split()})

    def cues(self) -> re.Pattern:
        """Finds the words that can give a clause weight: insults and threats."""
        starts = "|".join(map(re.escape, sorted(self.stems))) or "(?!)"
        threats = "|".join(map(re.escape, THREATS.split()))
        return re.compile(rf"\b(?:(?:{starts})|(?:{threats})\b)")

    def insult(self, word: str) -> float:
        return next((self.stems[word[:n]] for n in _STEM_LENGTHS if word[:n] in self.stems), 0.0)

    def clause(self, text: str) -> float:
        """Chance that a lower-cased clause is not toxic."""
        words = _WORD.findall(text)
        chances = [self.insult(w) for w in words]
        symbols = "".join(INSULT if c else self.words.get(w, OTHER) for w, c in zip(words, chances))
        for transducer in GRAMMAR:
            symbols = transducer(symbols)
        clean = 1.0
        for symbol, chance in zip(symbols, chances):
            if factor := FACTOR.get(symbol):
                clean *= 1 - min(0.98, factor * (chance or THREAT_CHANCE))
        return clean

    def score(self, text: str, cues: re.Pattern) -> float:
        """Chance, 0 to 1, that the text has a toxic clause."""
        text = text.lower()
        clean, end = 1.0, 0
        while found := cues.search(text, end):
            # The clause around the match, up to its punctuation on either side.
            start = max(end, *(text.rfind(c, end, found.start()) + 1 for c in ".!?;:\n"))
            clause = _CLAUSE.match(text, start)
            end = max(found.end(), clause.end() if clause else 0)
            clean *= self.clause(text[start:end])
        return 1 - clean


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """Learn insult stems from at most ``max_labelled`` labelled documents.

    The sample is drawn by hashed id. A stem is a word's first 4 to 8
    letters. It counts as an insult when toxic texts have it over three times as
    likely as clean ones, so clearly that chance is ruled out for all stems at
    once, and at least a hundredth of the toxic texts have it; its chance is
    about the share of toxic texts among those that have it. The common insults
    lose weight with each clean text that has them. Texts
    that share their smallest word-shingle hash, as near copies do, count
    once. An id with several labels is toxic if one of them says so. Without
    toxic labels the grammar has its common insults and threats alone.
    """
    sample = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).cast("bigint").alias("doc_id")).agg(
        F.max(F.col(label_col).cast("int")).alias("toxic"))
    # A fixed number of ids and labels.
    sample = F.broadcast(sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    read = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    texts = read.join(sample, "doc_id").select("text", "toxic").where("text IS NOT NULL")

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            keys = [int(shingle_hashes(t, 3).min(initial=_NO_SHINGLE)) >> 1 for t in utf8(batch, "text")]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *batch.columns], ["key", *batch.schema.names])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in portions(batches):
            for toxic, text in zip(batch.column("toxic").to_pylist(), strings(batch, "text")):
                stems = {w[:n] for w in set(_WORD.findall(text.lower())) for n in _STEM_LENGTHS if len(w) >= n}
                totals[toxic > 0].update(stems | {""})  # the empty stem counts the texts
        stems = list(totals[0].keys() | totals[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), *(pa.array([t[s] for s in stems], pa.int64()) for t in totals)], ["stem", "clean", "toxic"])

    distinct = texts.mapInArrow(key, "key bigint, text string, toxic int").groupBy("key").agg(F.max(F.struct("toxic", "text")).alias("t")).select("t.*")
    counts = distinct.mapInArrow(count, "stem string, clean bigint, toxic bigint").groupBy("stem").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = materialize(counts, "stem-counts")
    total = counts.where("stem = ''").first()
    chances = {w[: _STEM_LENGTHS[-1]]: KNOWN_CHANCE for w in INSULTS.split()}
    if total is None or not total.toxic or not total.clean:
        return ToxicityModel(chances)
    # Log likelihood ratio of the stem's own share of toxic texts against the overall share.
    share = total.toxic / (total.toxic + total.clean)
    have = F.col("toxic") + F.col("clean")
    ratio = F.col("toxic") * F.log(F.col("toxic") / (have * share)) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (have * (1 - share)))).otherwise(0)
    often = (F.col("toxic") >= total.toxic / 100) & (F.col("toxic") * total.clean > 3 * F.col("clean") * total.toxic)
    found = counts.where((F.col("stem") != "") & often).withColumn("ratio", ratio).where(F.col("ratio") > _RULED_OUT)
    learned: dict[str, float] = {}
    beginnings: set[str] = set()  # of the learned stems
    # A text has a bounded number of stems and the sample a bounded number of texts, so these lists are short.
    for row in found.orderBy(F.col("ratio").desc(), F.length("stem"), "stem").collect():
        own = {row.stem[:n] for n in _STEM_LENGTHS}
        if row.stem not in beginnings and not own & learned.keys():
            learned[row.stem] = 0.9 * row.toxic / (row.toxic + row.clean + 2)
            beginnings |= own
    for row in counts.where(F.col("stem").isin(list(chances))).collect():
        chances[row.stem] = (KNOWN_CHANCE * KNOWN_TEXTS + 0.9 * row.toxic) / (KNOWN_TEXTS + row.toxic + row.clean)
    return ToxicityModel(chances | learned)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every row; null and empty texts score 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cues = model.cues()
        for batch in portions(batches):
            scores = [model.score(t, cues) for t in strings(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    read = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return read.mapInArrow(run, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, columns unchanged."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cues = model.cues()
        for batch in portions(batches):
            texts = batch.column(names.index(text_col)).to_pylist()
            yield batch.filter(pa.array([model.score(t or "", cues) < threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

"""Language of a text by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.texts import portions, strings

BUCKET_BITS = 15
UNDETERMINED = "und"
_SLICE = 1 << 18  # characters hashed at a time
# Odd multipliers that spread the one to three characters of an n-gram.
_SPREAD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all 1-, 2- and 3-grams of the lower-cased text, a slice at a time."""
    for at in range(0, len(text), _SLICE):
        part = text[at : at + _SLICE + 2].lower()
        c = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        one = c * _SPREAD[0]
        two = one[:-1] ^ (c[1:] * _SPREAD[1])
        three = two[:-1] ^ (c[2:] * _SPREAD[2])
        for grams in (one, two, three):
            yield (grams[:_SLICE] * _SPREAD[0]) >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities, buckets by languages; its size is fixed by both."""

    languages: tuple[str, ...]
    log_grams: np.ndarray
    log_prior: np.ndarray


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row with a language; n-gram counts are summed on the cluster.

    Null texts count as empty. Without any such row the model knows no
    language and predicts ``und`` throughout.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in portions(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), strings(batch, "text")):
                total = grams.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                texts[lang] = texts.get(lang, 0) + 1
                for buckets in gram_buckets(text):
                    total += np.bincount(buckets, minlength=len(total))
        for lang, total in grams.items():
            at = np.flatnonzero(total)
            n = len(at) + 1  # bucket -1 counts the texts
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array(np.append(at, -1), pa.int32()), pa.array(np.append(total[at], texts[lang]), pa.int64())],
                ["lang", "bucket", "n"])

    read = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("lang IS NOT NULL")
    sums = read.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = tuple(sorted(set(sums.column("lang").to_pylist())))
    index = {lang: i for i, lang in enumerate(languages)}
    which = np.array([index[x] for x in sums.column("lang").to_pylist()], np.int64)
    bucket, n = sums.column("bucket").to_numpy(), sums.column("n").to_numpy()
    counts = np.full((1 << BUCKET_BITS, len(languages)), smoothing)
    prior = np.zeros(len(languages))
    counts[bucket[bucket >= 0], which[bucket >= 0]] += n[bucket >= 0]
    prior[which[bucket < 0]] = n[bucket < 0]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)), np.log(prior / max(prior.sum(), 1)))


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every row; score is the posterior probability.

    A text without a letter, and a null one, is ``und`` with score 0. Equal
    scores go to the language first by code point.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for batch in portions(batches):
            names, scores = [], []
            for text in strings(batch, "text"):
                if not learned.languages or not any(map(str.isalpha, text)):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = learned.log_prior.copy()
                for buckets in gram_buckets(text):
                    total += learned.log_grams[buckets].sum(axis=0)
                best = int(total.argmax())
                names.append(learned.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    read = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return read.mapInArrow(score, "doc_id bigint, lang_pred string, score double")

"""Scoring texts with a Brown class-based bigram model.

Words belong to classes. A word's probability is that of its class after
the class before it, times that of the word within its class:

    P(word | before) = P(class | class before) * P(word | class)

Classes are found by exchange clustering: every word of the training text
moves to the class that most raises the likelihood of that text. A first
clustering of the most frequent words, and of groups of the others by their
ending, gives each word the class it starts from. Then rounds over the whole
text count the classes before and after each word and move all words at
once, until a round gains little. An unseen word takes the class that most
words seen once with its ending are in. All unseen words of a class count as
one more word, as likely in total as those words seen once.

Counts cover all training documents. They are gathered per chunk of
documents with a dictionary of its own and summed per shelf, a part of the
vocabulary; the classes go back to the chunks. So neither the vocabulary nor
the corpus has to fit one task.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.texts import portions, utf8
from tally.session import materialize

FREQUENT = 600  # words that start from a class of their own finding
ENDINGS = 200  # groups of words by ending, for the start and for unseen words
CLASSES = 40
END = b" "  # the token that closes every document; no word holds a space
_CHUNK_WORDS = 1 << 18  # distinct words after which a chunk closes
_CHUNK_TOKENS = 1 << 24  # tokens after which it closes too
_SLICE = 1 << 20  # tokens scored at a time
_SHELF_WORDS = 1 << 16  # words of chunks on a shelf, on average
_LEAST_GAIN = 0.01  # share by which a round has to raise the information for another to follow
_ROWS = "chunk bigint, doc_id bigint, held_out boolean, tokens binary, word binary, local int, n bigint"


def _read(docs: DataFrame, id_col: str, text_col: str, held_out: Column) -> DataFrame:
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))


def _tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, compressed with bytes of the same weight side by side."""
    planes = [np.asarray(c, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns]
    return np.array([len(p) for p in planes], np.int64).tobytes() + pa.compress(b"".join(planes), "zstd", asbytes=True)


def _unpack(packed: bytes, columns: int) -> list[np.ndarray]:
    sizes = np.frombuffer(packed, np.int64, columns)
    planes = np.frombuffer(pa.decompress(packed[8 * columns :], int(sizes.sum()), "zstd", asbytes=True), np.uint8)
    return [np.ascontiguousarray(p.reshape(8, -1).T).view(np.int64).ravel() for p in np.split(planes, np.cumsum(sizes)[:-1])]


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of documents as numbers of a chunk's words, and rows of the words with their training counts."""
    def table(size: int, **columns) -> pa.RecordBatch:
        names = [c.split()[0] for c in _ROWS.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.int32(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(columns[c], k) if c in columns else pa.nulls(size, k) for c, k in zip(names, kinds)], names)

    def words() -> defaultdict:
        numbers: defaultdict = defaultdict()
        numbers.default_factory = numbers.__len__
        return numbers

    def close() -> pa.RecordBatch:
        full = np.zeros(len(numbers), np.int64)
        full[: len(counts)] = counts
        return table(len(numbers), chunk=np.full(len(numbers), chunk), word=list(numbers), local=np.arange(len(numbers)), n=full)

    chunk, numbers, counts, tokens = TaskContext.get().partitionId() << 32, words(), np.zeros(0, np.int64), 0
    for batch in portions(batches):
        held = batch.column("held_out").to_pylist()
        rows = []
        for text in utf8(batch, "text"):
            words_of_text = _tokens(text)
            rows.append(np.fromiter(map(numbers.__getitem__, words_of_text), np.int32, len(words_of_text)))
        learned = np.bincount(np.concatenate([np.empty(0, np.int32), *(r for r, h in zip(rows, held) if not h)]).astype(np.int64), minlength=len(numbers))
        learned[: len(counts)] += counts
        counts = learned
        yield table(len(rows), chunk=np.full(len(rows), chunk), doc_id=batch.column("doc_id"), held_out=held, tokens=[_pack(r) for r in rows], n=[len(r) for r in rows])
        tokens += sum(map(len, rows))
        if len(numbers) > _CHUNK_WORDS or tokens > _CHUNK_TOKENS:
            yield close()
            chunk, numbers, counts, tokens = chunk + 1, words(), np.zeros(0, np.int64), 0
    if numbers:
        yield close()


class _Units(dict):
    """Word to unit: 0 for the end, then the frequent words, then the endings."""

    def __init__(self, frequent: list[bytes]):
        super().__init__({END: 0} | {w: i + 1 for i, w in enumerate(frequent)})
        self.first_ending = len(frequent) + 1

    def __missing__(self, word: bytes) -> int:
        return self.first_ending + zlib.crc32(word[-3:]) % ENDINGS


def exchange_clusters(pairs: np.ndarray, classes: int, sweeps: int = 12) -> np.ndarray:
    """Class of each unit from how often one (row) comes before another (column).

    Unit 0 keeps class 0 for itself.
    """
    def x_log_x(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    pairs = pairs.astype(np.float64)
    n = len(pairs)
    by_size = np.argsort(-(pairs.sum(axis=0) + pairs.sum(axis=1)), kind="stable")
    by_size = by_size[by_size != 0]
    of = np.zeros(n, np.int64)
    of[by_size] = np.arange(n - 1) % (classes - 1) + 1
    member = np.eye(classes)[of]
    joint = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for u in by_size:
            old, self_pairs = of[u], pairs[u, u]
            after = np.bincount(of, pairs[u], classes)
            before = np.bincount(of, pairs[:, u], classes)
            after[old] -= self_pairs
            before[old] -= self_pairs
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= self_pairs
            now = x_log_x(joint)
            row, column = x_log_x(joint + after) - now, x_log_x(joint + before[:, None]) - now
            here = np.diag(joint)
            gain = row.sum(axis=1) - np.diag(row) + column.sum(axis=0) - np.diag(column)
            gain += x_log_x(here + after + before + self_pairs) - x_log_x(here)
            for sums, more in ((joint.sum(axis=1), after.sum()), (joint.sum(axis=0), before.sum())):
                gain -= x_log_x(sums + more + self_pairs) - x_log_x(sums)
            gain[0] = -np.inf
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            moved += new != old
            of[u] = new
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += self_pairs
        if not moved:
            break
    return of


def _sparse(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps between the places of the counts above 0, and these counts."""
    at = np.flatnonzero(counts)
    return np.diff(at, prepend=0), counts[at]


def _places(shelf: int, chunks, places: list[tuple[np.ndarray, np.ndarray]], *of_slot: np.ndarray) -> pd.DataFrame:
    """What a shelf tells each chunk: numbers there, slots on the shelf, and the columns of these slots."""
    return pd.DataFrame({"shelf": shelf, "chunk": chunks, "body": [_pack(local, slot, *(c[slot] for c in of_slot)) for local, slot in places]})


def _slices(texts: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Documents in parts of about ``_SLICE`` tokens, with these tokens."""
    part = np.cumsum(texts["n"].to_numpy()) // _SLICE
    for p in np.unique(part):
        rows = texts[part == p]
        yield rows, np.concatenate([_unpack(t, 1)[0] for t in rows["tokens"]])


def _contexts(texts: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
    """A chunk's places with how often each class stands before and after each word in training."""
    told = [_unpack(b, 5) for b in places["body"]]
    local, classes = (np.concatenate([t[i] for t in told]) if told else np.empty(0, np.int64) for i in (0, 4))
    class_of, place = np.zeros(len(local), np.int64), np.zeros(len(local), np.int64)
    class_of[local], place[local] = classes, np.arange(len(local))
    sides = np.zeros((2, len(local) * CLASSES), np.int64)
    for _, tokens in _slices(texts[~texts["held_out"].astype(bool)]):
        row, near = place[tokens] * CLASSES, class_of[tokens]
        for counts, shift in zip(sides, (1, -1)):  # every slice ends with an end, which thus stands before its first word too
            np.add.at(counts, row + np.roll(near, shift), 1)
    found: list[list[np.ndarray]] = [[*t] for t in told]
    for counts in sides:
        first = 0
        for t in found:
            last = first + len(t[0]) * CLASSES
            t += _sparse(counts[first:last])
            first = last
    return pd.DataFrame({"shelf": places["shelf"], "chunk": places["chunk"], "body": [_pack(*t) for t in found]})


def _shelf(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """A shelf's words with their contexts over all chunks, and its share of the sums that the model needs."""
    told = [_unpack(b, 9) for b in rows["body"]]
    size = 1 + max(int(t[1].max()) for t in told)
    of_slot, contexts = np.zeros((3, size), np.int64), np.zeros((2, size * CLASSES), np.int64)
    for _, slot, total, ending, classes, *sides in told:
        of_slot[:, slot] = total, ending, classes
        for counts, steps, n in zip(contexts, sides[::2], sides[1::2]):
            at = np.cumsum(steps)
            counts[slot[at // CLASSES] * CLASSES + at % CLASSES] += n  # a chunk has each word once
    total, ending, classes = of_slot
    joint = np.zeros((CLASSES, CLASSES), np.int64)
    np.add.at(joint, classes, contexts[0].reshape(size, CLASSES))
    once = np.bincount((ending * CLASSES + classes)[total == 1], minlength=ENDINGS * CLASSES)
    return pd.DataFrame({"shelf": [key[0]], "chunks": [rows["chunk"].tolist()], "places": [[_pack(*t[:2]) for t in told]],
                         "body": [_pack(*of_slot, *_sparse(contexts[0]), *_sparse(contexts[1]))], "sums": [np.concatenate([joint.T.ravel(), once])]})


def _lift(joint: np.ndarray) -> np.ndarray:
    """How much more often than by chance a class (row) stands before another (column)."""
    chance = np.outer(joint.sum(axis=1), joint.sum(axis=0)) / max(joint.sum(), 1)
    return np.divide(joint, chance, out=np.zeros(joint.shape), where=chance > 0)


def information(joint: np.ndarray) -> float:
    """What a class tells about the next one, in nats a token: the likelihood without what no move changes."""
    return float((joint * np.log(np.maximum(_lift(joint), 1e-300))).sum() / max(joint.sum(), 1))


def best_classes(classes: np.ndarray, before: np.ndarray, after: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """The class of most likelihood for each word, from how often each class stands before and after it."""
    worth = np.log(_lift(joint) + 0.01)
    gain = before @ worth + after @ worth.T
    gain[:, (joint.sum(axis=0) == 0) | (np.arange(len(joint)) == 0)] = -np.inf
    best = gain.argmax(axis=1)
    rows = np.arange(len(classes))
    better = gain[rows, best] > gain[rows, classes] + 1e-6
    return np.where((classes != 0) & better, best, classes)


@dataclass(frozen=True)
class ClassModel:
    """Class of each ending's unseen words and log10 probabilities; the size is fixed by endings and classes."""

    unseen_class: np.ndarray
    transitions: np.ndarray
    class_tokens: np.ndarray
    unseen: np.ndarray
    train_tokens: int
    vocabulary: int

    def score(self, counts: np.ndarray, classes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Known words, base score and model score of the documents that start at ``starts``."""
        before = np.roll(classes, 1)
        before[starts] = 0
        mass = self.class_tokens + self.unseen
        word = np.where(counts > 0, counts, self.unseen[classes]) / mass[classes]
        base = np.log10((counts + 1) / (self.train_tokens + self.vocabulary + 1))
        total = self.transitions[before, classes] + np.log10(word)
        return tuple(np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64), base, total))


def _fit(joint: np.ndarray, once: np.ndarray, start: np.ndarray, tokens: int, vocabulary: int) -> ClassModel:
    """From the classes' neighbours, the words seen once by ending and class, and each ending's class at the start."""
    unseen_class = (once + 0.5 * np.eye(CLASSES)[start]).argmax(axis=1)
    class_tokens, unseen = joint.sum(axis=0), np.bincount(unseen_class, once.sum(axis=1) + 0.5, CLASSES)
    # Class 0 has the end alone; it needs mass where nothing was learned.
    unseen[0] = 0 if class_tokens[0] else 1
    used = (class_tokens + unseen) > 0
    overall = (class_tokens + used) / (class_tokens + used).sum()
    smooth = 20.0
    transitions = (joint + smooth * overall) / (joint.sum(axis=1, keepdims=True) + smooth)
    with np.errstate(divide="ignore"):
        return ClassModel(unseen_class, np.log10(transitions), class_tokens, unseen, tokens, vocabulary)


def _without_shuffle_files(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table; what its exchanges wrote goes once it is there, so that rounds do not pile up."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, None)
    conf.set(key, "true")
    try:
        return materialize(df, name)
    finally:
        conf.unset(key) if before is None else conf.set(key, before)


def class_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row after learning from those that are not ``held_out``.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score). Tokens are words with A-Z lower-cased, then one end; null texts
    are empty and have the end alone. base_score is the log10 probability
    under add-one word counts, score that under the class model. Without
    training rows every word is unseen.
    """
    read = _read(docs, id_col, text_col, held_out)
    numbered = materialize(read.mapInArrow(_numbered, _ROWS), "numbered-words")
    words = numbered.where("word IS NOT NULL").select("chunk", "word", "local", "n")
    counts = materialize(words.groupBy("word").agg(F.sum("n").alias("total")), "word-counts")
    tokens, vocabulary = counts.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count(F.when(F.col("total") > 0, 1))).first()
    top = counts.where((F.col("total") > 1) & (F.col("word") != F.lit(bytearray(END)))).orderBy(F.col("total").desc(), "word").limit(FREQUENT).collect()
    units = _Units([bytes(r.word) for r in top])
    size = units.first_ending + ENDINGS

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in portions(batches):
            rows = [np.zeros(1, np.int64)]  # an end stands before the first document
            for text in utf8(batch, "text"):
                seq = _tokens(text)
                rows.append(np.fromiter(map(units.__getitem__, seq), np.int64, len(seq)))
            stream = np.concatenate(rows)
            total += np.bincount(stream[:-1] * size + stream[1:], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at], pa.int64())], ["pair", "n"])

    # At most a number for every two units, whatever the input.
    summed = read.where(~F.col("held_out")).select("text").mapInArrow(neighbours, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[summed.column("pair").to_numpy()] = summed.column("n").to_numpy()

    start = exchange_clusters(pairs.reshape(size, size), CLASSES)
    shelves = words.count() // _SHELF_WORDS + 1

    def shelve(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        slot, names = pd.factorize(found["word"])
        ending = np.array([zlib.crc32(w[-3:]) % ENDINGS for w in names])
        rows = [(c, (r["local"].to_numpy(), slot[r["at"]])) for c, r in found.assign(at=np.arange(len(found))).groupby("chunk")]
        return _places(key[0], [c for c, _ in rows], [p for _, p in rows], np.bincount(slot, found["n"]).astype(np.int64), ending, start[[units[w] for w in names]])

    texts = numbered.where("tokens IS NOT NULL").select("chunk", "doc_id", "held_out", "tokens", "n")
    place = "shelf bigint, chunk bigint, body binary"

    def counted(places: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
        """The shelves with all contexts, how often classes follow each other, and words seen once by ending and class."""
        found = texts.groupBy("chunk").cogroup(places.groupBy("chunk")).applyInPandas(_contexts, place)
        shelved = found.groupBy("shelf").applyInPandas(_shelf, "shelf bigint, chunks array<bigint>, places array<binary>, body binary, sums array<bigint>")
        shelved = _without_shuffle_files(shelved, "word-classes")
        sums = np.zeros(CLASSES * (CLASSES + ENDINGS))
        for at, n in shelved.select(F.posexplode("sums").alias("at", "n")).where("n > 0").groupBy("at").agg(F.sum("n")).collect():
            sums[at] = n
        return shelved, *np.split(sums.reshape(-1, CLASSES), [CLASSES])

    def places(shelved: DataFrame, joint: np.ndarray | None = None) -> DataFrame:
        """What the shelves tell the chunks, after a move of all words where ``joint`` is given."""
        def tell(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for r in frame.itertuples():
                    total, ending, classes, *sides = _unpack(r.body, 7)
                    if joint is not None:
                        contexts = np.zeros((2, len(total) * CLASSES))
                        for counts, steps, n in zip(contexts, sides[::2], sides[1::2]):
                            counts[np.cumsum(steps)] = n
                        classes = best_classes(classes, *contexts.reshape(2, -1, CLASSES), joint)
                    yield _places(r.shelf, r.chunks, [tuple(_unpack(p, 2)) for p in r.places], total, ending, classes)

        return shelved.select("shelf", "chunks", "places", "body").mapInPandas(tell, place)

    best = counted(words.groupBy(F.pmod(F.xxhash64("word"), F.lit(shelves)).alias("shelf")).applyInPandas(shelve, place))
    while True:
        moved = counted(places(best[0], best[1]))
        known, now = information(best[1]), information(moved[1])
        if now > known:
            best = moved
        if now <= known * (1 + _LEAST_GAIN):
            break
    model = docs.sparkSession.sparkContext.broadcast(_fit(*best[1:], start[units.first_ending :], int(tokens), int(vocabulary)))

    def score(held: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        learned = model.value
        told = [np.concatenate(c) for c in zip(*(_unpack(b, 5) for b in known["body"]))]
        total, class_of = np.zeros((2, len(told[0])), np.int64)
        total[told[0]] = told[2]
        class_of[told[0]] = np.where((told[2] > 0) | (told[4] == 0), told[4], learned.unseen_class[told[3]])
        out = []
        for rows, local in _slices(held):
            n = rows["n"].to_numpy()
            n_known, base, own = learned.score(total[local], class_of[local], np.cumsum(n) - n)
            out.append(pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "held_out": rows["held_out"].astype(bool), "n_tokens": n, "n_known": n_known,
                                     "train_tokens": learned.train_tokens, "base_score": base, "score": own}))
        return pd.concat(out)

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return texts.groupBy("chunk").cogroup(places(best[0]).groupBy("chunk")).applyInPandas(score, schema)

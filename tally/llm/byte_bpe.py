"""Byte-level BPE over whole texts, long ones as overlapping chunks.

A text is first cut into pre-tokens by a split pattern, then each
pre-token's bytes are merged by rank. Long texts are dealt out as chunks
that overlap up to the next place where pre-tokenisation resynchronises:
a position at which every pre-tokenisation has a boundary, wherever it
began, because no match of the pattern runs across it. Each chunk is
pre-tokenised and encoded between its own two such places, and the ids
are joined in order. Decoding joins the raw bytes of the ids.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.texts import portions, strings

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 15

# Places no match of the pattern above runs across: from a character that is
# not white space to white space, from a letter to a digit or a punctuation
# mark (for scripts written without spaces), and from a digit to a letter or a
# punctuation mark (for encoded data). A piece that ends there does not end in
# white space, so the pattern's look-ahead finds the same in it.
_RESYNC = re.compile(
    r"(?<=\S)(?=[ \t\n\r])"
    r"|(?<=[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁぁ-ゖァ-ヺ一-龥가-힣])"
    r"(?=[0-9.,;:!?、。！，：；？])"
    r"|(?<=[0-9])(?=[A-Za-z.,;:!?])"
)


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file with one base64 token and its rank a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}


class Codec:
    """A vocabulary to send to tasks; each worker builds its tables once.

    The size is that of the vocabulary file, whatever the input.
    """

    def __init__(self, spark, path: str, pattern: str = SPLIT_PATTERN):
        self.shared = spark.sparkContext.broadcast((read_ranks(path), pattern))

    def encoding(self) -> tiktoken.Encoding:
        return _encoding(self.shared)

    def token_bytes(self) -> list[bytes | None]:
        return _token_bytes(self.shared)


@lru_cache(maxsize=2)
def _encoding(shared) -> tiktoken.Encoding:
    ranks, pattern = shared.value
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(shared) -> list[bytes | None]:
    ranks, _ = shared.value
    table: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def overlapping_chunks(text: str, chunk_chars: int) -> Iterator[str]:
    """Chunks of a text; each but the first starts one character early.

    Every chunk runs on to the first resynchronising place at or after its
    nominal end, however far away that is. Nominal starts on the way there are
    skipped, so all chunks together hold at most twice the text.
    """
    start = 0
    while start < len(text):
        stop = start + chunk_chars
        found = _RESYNC.search(text, stop) if stop < len(text) else None
        end = found.start() if found else len(text)
        yield text[max(0, start - 1) : end]
        start = end - end % chunk_chars if found else end


def own_piece(chunk: str, first: bool) -> str:
    """The part of a chunk from its first resynchronising place on."""
    if first:
        return chunk
    found = _RESYNC.search(chunk, 1)
    return chunk[found.start() :] if found else ""


def _id_lists(encoding: tiktoken.Encoding, texts: list[str]) -> pa.ListArray:
    parts = [encoding.encode_to_numpy(t, disallowed_special=()) for t in texts]
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    flat = np.concatenate(parts).astype(np.int32) if parts else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def encode(
    docs: DataFrame, codec: Codec, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """(doc_id, token_ids) of every row, without special tokens.

    A null or empty text has no ids. Names of special tokens in a text are
    ordinary text. Rows that repeat an id are encoded each for itself.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            ids = _id_lists(codec.encoding(), strings(batch, "text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "token_ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in portions(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), strings(batch, "text")):
                row += 1
                chunks = list(overlapping_chunks(text, chunk_chars))
                n = len(chunks)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * n, pa.int64()), pa.array([doc_id] * n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(chunks, pa.string())],
                    ["row", "doc_id", "part", "text"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            own = [own_piece(t, part == 0) for t, part in zip(strings(batch, "text"), batch.column("part").to_pylist())]
            ids = _id_lists(codec.encoding(), own)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), batch.column("part"), ids], ["row", "doc_id", "part", "ids"])

    read = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    long_text = F.coalesce(F.length("text"), F.lit(0)) > chunk_chars
    short = read.where(~long_text).mapInArrow(whole, "doc_id bigint, token_ids array<int>")
    chunks = read.where(long_text).mapInArrow(cut, "row bigint, doc_id bigint, part int, text string").repartition("row", "part")
    joined = chunks.mapInArrow(pieces, "row bigint, doc_id bigint, part int, ids array<int>").groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts"))
    return short.union(joined.select("doc_id", F.flatten("parts.ids").alias("token_ids")))


def decode(encoded: DataFrame, codec: Codec, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """``encoded`` with the joined raw bytes of its ids in ``out_col``.

    Null lists decode to null, and so do lists with a null or an id that the
    vocabulary lacks. An existing column ``out_col`` is replaced.
    """
    kept = [c for c in encoded.columns if c != out_col]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array(codec.token_bytes(), object)
        for batch in portions(batches):
            lists = batch.column(kept.index(ids_col))
            ids = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
            out, at = [], 0
            for n in lists.value_lengths().to_pylist():
                part = ids[at : at + (n or 0)]
                at += n or 0
                known = n is not None and not (n and (part.min() < 0 or part.max() >= len(table)))
                tokens = table[part].tolist() if known else [None]
                out.append(None if None in tokens else b"".join(tokens))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(kept))), pa.array(out, pa.binary())], [*kept, out_col])

    frame = encoded.select(*kept)
    schema = frame.select("*", F.lit(None).cast("binary").alias(out_col)).schema
    return frame.mapInArrow(join, schema)

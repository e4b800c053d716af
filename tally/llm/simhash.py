"""Near-duplicate documents by SimHash fingerprints and covering hashing.

A fingerprint has one bit per position of a 64-bit hash: set when more
than half of the document's word shingles have it set. Documents whose
fingerprints differ in at most ``radius`` bits are linked, and linked
documents form components.

Candidates come from covering locality-sensitive hashing: each of the
2^(radius+1) - 1 tables keeps only the bits of one structured mask, and
the masks are built so that any ``radius`` bit positions are left out by
at least one of them. Every pair within the radius therefore collides in
some table; fingerprints that collide nowhere have no neighbour.

Colliding fingerprints are then checked exactly without pairing the
members of a table's bucket: two fingerprints are within 2t bits exactly
when some point lies within t bits of both, so each emits the points
around it and points reached from several fingerprints link them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.groups import connected_components
from tally.llm.texts import portions, utf8
from tally.session import materialize

BITS = 64
SEED = 42
_SLICE = 1 << 16  # shingles whose bits are counted at a time


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, repeats included."""
    tokens = text.lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    if len(tokens) < words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(tokens), SEED)], np.uint64)
    runs = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(s, SEED) for s in runs), np.uint64, len(tokens) - words + 1)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes; 0 for none."""
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _SLICE):
        part = hashes[at : at + _SLICE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row; the 64 bits are held in a bigint.

    Only A-Z are lower-cased. A text with fewer words than a shingle is one
    shingle; a null text or one without words has fingerprint 0. Every row
    is kept, repeated ones and those without an id too.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            bits = np.array([majority_bits(shingle_hashes(t, shingle_words)) for t in utf8(batch, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    read = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return read.mapInArrow(compute, "doc_id bigint, fingerprint bigint")


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Masks of which at least one leaves out any given ``radius`` positions.

    Positions carry codes 1 to 2^(radius+1) - 1 in turn, and mask v keeps
    those whose code has an odd number of bits in common with v. Any
    ``radius`` codes have a common v that is orthogonal to all of them.
    """
    codes = (1 << (radius + 1)) - 1
    return [
        sum(1 << i for i in range(bits) if ((i % codes + 1) & v).bit_count() % 2)
        for v in range(1, codes + 1)
    ]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >= 1 << (BITS - 1) else x


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b), a < b, that connect distinct fingerprints within ``radius`` bits.

    ``prints`` holds each fingerprint once. Not every pair is listed, but
    fingerprints within the radius are always connected. The radius is even.
    """
    if radius % 2 or radius < 2:
        raise ValueError("the radius must be an even number of bits, 2 or more")
    keys = [F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
            for t, m in enumerate(covering_masks(radius))]
    hashed = prints.select("fingerprint", F.inline(F.array(*keys)))
    shared = hashed.groupBy("t", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("t", "key")
    close = hashed.join(shared, ["t", "key"], "left_semi").select("fingerprint").distinct()
    flips = [0] + [sum(1 << i for i in at) for n in range(1, radius // 2 + 1) for at in combinations(range(BITS), n)]
    around = F.array(*(F.lit(_signed(f)) for f in flips))
    points = close.select("fingerprint", F.explode(around).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
    # At most as many fingerprints reach a point as there are points around one.
    met = points.groupBy("point").agg(F.sort_array(F.collect_list("fingerprint")).alias("near")).where(F.size("near") > 1)
    return met.select(F.col("near")[0].alias("a"), F.explode(F.expr("slice(near, 2, size(near) - 1)")).alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    component_id is the smallest id reachable over links between
    fingerprints at most ``radius`` bits apart, the row's own included. It
    is null only where no row of a component has an id.
    """
    rows = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    prints = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(prints, radius))
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    rooted = materialize(rooted, "fingerprint-roots")
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = materialize(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return rows.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every component of near duplicates: that of the smallest id.

    Rows are told apart by a key of their own, so ids may repeat or be null;
    a row without an id stays only where no near copy has one.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    keyed = materialize(docs.select(F.monotonically_increasing_id().alias("key"), row), "keyed-rows")
    found = near_duplicates(keyed.select("key", F.col("row")[text_col].alias("text")), "key", "text", shingle_words, radius)
    ids = keyed.select("key", F.col("row")[id_col].alias("id"))
    named = materialize(found.select(F.col("doc_id").alias("key"), F.col("component_id").alias("component")).join(ids, "key"), "row-components")
    first = named.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")).alias("first"))
    copies = materialize(named.join(first, "component").where(F.col("key") != F.col("first")["key"]).select("key"), "copies")
    return keyed.join(copies, "key", "left_anti").select("row.*")


def hex_fingerprint(fingerprint: str = "fingerprint"):
    """The fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))

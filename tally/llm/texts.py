"""Reading text columns of Arrow batches, and splits shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of bytes other than space, tab and line controls.
# bytes.split() without arguments splits at exactly these.
WORD = r"[^\x20\x09-\x0D]+"


def portions(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows, so that few texts are Python objects at a time.

    What earlier batches took goes back to the system, as idle workers keep it otherwise.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        pa.default_memory_pool().release_unused()


def utf8(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null reads as empty."""
    return [t or b"" for t in batch.column(name).cast(pa.binary()).to_pylist()]


def strings(batch: pa.RecordBatch, name: str) -> list[str]:
    """The column's texts; null reads as empty."""
    return [t or "" for t in batch.column(name).to_pylist()]


def id_remainder(id_col: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus`` (null ids: 0)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus, F.lit(0))

"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retroforge.sources.tables import table_path

#: Tables of at most so many rows may be broadcast (some tens of MB).
BROADCAST_ROWS = 200_000

#: Python works on texts in pieces of about this many bytes, whatever Spark's batch size.
PIECE_BYTES = 2_000_000

WORDS = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def whole_text(text: str = "text") -> Column:
    """The text, with null as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for a side known to have at most ``limit`` rows; else Spark shuffles both sides."""
    return F.broadcast(df) if rows <= limit else df


def free_prefix(df: DataFrame) -> str:
    """A text with which no column name of ``df`` begins, for columns to join it with."""
    prefix = "key_"
    while any(c.lower().startswith(prefix) for c in df.columns):
        prefix = "_" + prefix
    return prefix


def join_rows(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` joined to ``found`` by ``doc_id`` and by ``text_key``, the hash of the text; null ids are equal.

    Semi and anti joins leave the columns of ``docs`` alone, whatever their names.
    """
    prefix = free_prefix(docs)
    found = found.withColumnsRenamed({"doc_id": prefix + "id", "text_key": prefix + "text"})
    same = F.col("doc_id").eqNullSafe(F.col(prefix + "id")) & (F.xxhash64("text") == F.col(prefix + "text"))
    return docs.join(found, same, how)


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text; a longer text is a run of its own."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(text)).fill_null(0).to_pylist()
        start, held = 0, 0
        for i, n in enumerate(lengths):
            if held and held + n > size:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < len(lengths):
            yield batch.slice(start)


def map_texts(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``function`` to runs of rows of ``df``, which has a column ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield function(piece)
    return df.mapInArrow(run, schema)

"""Passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of each text; a chunk ends where its low bits
are zero.  The hash sees only the last 12 bytes, so the same passage has the
same chunks wherever it stands, whatever is inserted before it.  Chunks with
equal digests in several documents are repeats, and neighbouring repeats form
passages.  The document with the least doc_id keeps a chunk; others can drop it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retroforge.llm.common import documents, map_texts, whole_text
from retroforge.llm.textarrays import BYTE_VALUES, span_hashes, text_bytes

#: Chunks have 32 bytes on average, 8 at least unless a text ends.
CUT_BITS = 5
LEAST_CHUNK = 8

#: Neighbouring repeats of fewer characters are common phrases, not passages.  A
#: passage of 50 words (300 characters) loses its ends to chunks that begin or end outside.
LEAST_PASSAGE = 80

GEAR = (BYTE_VALUES >> np.uint64(40)).astype(np.uint16)


def cut_points(data: np.ndarray) -> np.ndarray:
    """Positions behind which the gear hash cuts: bits 11 to 15, which 12 to 16 bytes decide.

    The hash is the sum of GEAR[byte] << distance, built by doubling its reach.
    """
    rolled = GEAR[data]
    for reach in (1, 2, 4, 8):
        longer = rolled.copy()
        longer[reach:] += rolled[:-reach] << np.uint16(reach)
        rolled = longer
    raw = np.flatnonzero(rolled >> np.uint16(16 - CUT_BITS) == 0) + 1
    # Of cuts that follow each other closely the first stays, so runs of one letter are one chunk.
    return raw[np.diff(raw, prepend=-LEAST_CHUNK) >= LEAST_CHUNK]


def chunk_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """A row for each chunk: digest and span in code points."""
    data, offsets = text_bytes(batch.column("text"))
    bounds = np.unique(np.concatenate([offsets, cut_points(data)]))
    starts, ends = bounds[:-1], bounds[1:]
    doc = np.searchsorted(offsets, starts, "right") - 1
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    begin = points[offsets[doc]]
    return pa.record_batch({
        "doc_id": batch.column("doc_id").take(pa.array(doc)), "text_key": batch.column("text_key").take(pa.array(doc)),
        "digest": span_hashes(data, starts, ends).view(np.int64),
        "start": (points[starts] - begin).astype(np.int32), "end": (points[ends] - begin).astype(np.int32)})


def passages(chunks: list[dict], least: int) -> list[dict]:
    """Neighbouring chunks as one span each, without those under ``least`` characters."""
    joined: list[dict] = []
    for chunk in chunks:
        if joined and joined[-1]["end"] == chunk["start"]:
            joined[-1]["end"] = chunk["end"]
        else:
            joined.append({"start": chunk["start"], "end": chunk["end"]})
    return [p for p in joined if p["end"] - p["start"] >= least]


def find_repeats(docs: DataFrame, least: int = LEAST_PASSAGE) -> DataFrame:
    """Passages of each document that other documents have too.

    Returns doc_id, text_key, repeated (all such spans) and removable (those that a
    document with a smaller doc_id keeps); start and end in code points.  Documents
    without repeats have no row.  Rows with one doc_id count as one document, and
    a null doc_id makes nothing a repeat.  Other columns are ignored.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), whole_text().alias("text"))
    chunks = map_texts(texts, chunk_texts, "doc_id long, text_key long, digest long, start int, end int")
    shared = (chunks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .filter("first < last").select("digest", "first"))
    found = (chunks.join(shared.hint("merge"), "digest")
             .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(F.struct(
                 "start", "end", (F.col("doc_id") > F.col("first")).alias("later")))).alias("chunks")))

    def merge(batches):
        for batch in batches:
            lists = batch.column("chunks").to_pylist()
            spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                "repeated": pa.array([passages(x, least) for x in lists], spans),
                "removable": pa.array([passages([c for c in x if c["later"]], least) for x in lists], spans)})

    spans = "array<struct<start:int,end:int>>"
    return (found.mapInArrow(merge, f"doc_id long, text_key long, repeated {spans}, removable {spans}")
            .filter(F.size("repeated") > 0))


def repeats_report(docs: DataFrame) -> DataFrame:
    """For each document: its length, how many passages it shares with others, the
    characters in them, the characters it can drop, and the spans as ``start:end``, comma-joined."""
    found = find_repeats(docs).withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.length(whole_text()).alias("n_chars"))

    def length(spans: str):
        return F.coalesce(F.aggregate(spans, F.lit(0), lambda n, s: n + s["end"] - s["start"]), F.lit(0))

    return (rows.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
            .select("doc_id", "n_chars", F.coalesce(F.size("repeated"), F.lit(0)).alias("n_passages"),
                    length("repeated").alias("repeated_chars"), length("removable").alias("removable_chars"),
                    F.coalesce(F.array_join(F.transform("repeated", lambda s: F.concat_ws(":", s["start"], s["end"])), ","),
                               F.lit("")).alias("spans")))


def repeats_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that repeat across all documents."""
    return repeats_report(documents(spark, data_dir))

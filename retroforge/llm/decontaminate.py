"""Find benchmark passages in documents by winnowed fingerprints.

A window of 13 words of a benchmark item, found in a document, is a hit.  Both
sides are winnowed: of any 9 neighbouring 5-word hashes the least is kept, so two
texts that share 13 words share a kept hash.  Documents look their kept hashes
up among those of the benchmark, and extend each hit to the windows around it,
which are compared whole.  An item of fewer than 13 words is a single window.

The benchmark is taken in blocks of bounded size, each sent to all tasks, so the
documents are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retroforge.llm.common import documents, join_rows, map_texts, whole_text
from retroforge.llm.textarrays import NOT_ALPHANUMERIC, gram_hashes, starts_of_grams, words

WINDOW = 13
GRAM = 5

#: Benchmark text in one block, in characters.
BLOCK_CHARS = 20_000_000


def winnow(hashes: np.ndarray, size: int) -> np.ndarray:
    """True where a hash is the least of some ``size`` neighbours (the last, if several are)."""
    kept = np.zeros(len(hashes), bool)
    if len(hashes) >= size:
        views = np.lib.stride_tricks.sliding_window_view(hashes[::-1], size)
        kept[len(hashes) - 1 - (np.argmin(views, axis=1) + np.arange(len(views)))] = True
    return kept


def contains(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """True for each of ``values`` that is in ``sorted_values``."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    at = np.searchsorted(sorted_values, values)
    at[at == len(sorted_values)] = 0
    return sorted_values[at] == values


@dataclass
class Benchmark:
    """Windows of a block of items by their number of words: hashes in order and the item of each; and kept hashes."""

    windows: dict[int, tuple[np.ndarray, np.ndarray]]
    fingerprints: np.ndarray
    item_ids: list[int]


def index_benchmark(item_ids: list[int], texts: list[str | None]) -> Benchmark:
    """Winnowed fingerprints and whole windows of benchmark items."""
    found = words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
    counts, windows = found.counts, {}
    for n in sorted(set(np.minimum(counts[counts > 0], WINDOW).tolist())):
        hashes, inside = gram_hashes(found.hashes, n), starts_of_grams(found.first, n)
        item = found.text[:len(hashes)]
        inside &= (counts[item] == n) | (n == WINDOW)
        order = np.lexsort((item[inside], hashes[inside]))
        windows[n] = hashes[inside][order], item[inside][order]
    grams, inside = gram_hashes(found.hashes, GRAM), starts_of_grams(found.first, GRAM)
    item = found.text[:len(grams)]
    kept = [grams[(item == i) & inside][winnow(grams[(item == i) & inside], WINDOW - GRAM + 1)]
            for i in np.flatnonzero(counts >= WINDOW)]
    return Benchmark(windows, np.unique(np.concatenate(kept)) if kept else np.zeros(0, np.uint64), item_ids)


def candidate_starts(hashes: np.ndarray, benchmark: Benchmark) -> np.ndarray:
    """Starts of the 13-word windows around each kept hash that the benchmark keeps too."""
    grams = gram_hashes(hashes, GRAM)
    kept = np.flatnonzero(winnow(grams, WINDOW - GRAM + 1))
    hits = kept[contains(benchmark.fingerprints, grams[kept])]
    near = (hits[:, None] - np.arange(WINDOW - GRAM + 1)).ravel()
    return np.unique(near[(near >= 0) & (near <= len(hashes) - WINDOW)])


def find_passages(batch: pa.RecordBatch, benchmark: Benchmark) -> pa.RecordBatch:
    """Hit words (runs as begin, end) and items of each document of a batch."""
    found = words(batch.column("text"), NOT_ALPHANUMERIC)
    text, total = found.text, len(found.hashes)
    change, doc_of, item_of = np.zeros(total + 1, np.int64), [], []
    for n, (window_hashes, items) in benchmark.windows.items():
        if total < n:
            continue
        if n == WINDOW:
            starts = candidate_starts(found.hashes, benchmark)
            hashes = np.array([], np.uint64)
            if len(starts):
                runs = np.lib.stride_tricks.sliding_window_view(found.hashes, n)[starts]
                hashes = gram_hashes(runs.ravel(), n)[::n]
        else:
            hashes, starts = gram_hashes(found.hashes, n), np.arange(total - n + 1)
        hit = contains(window_hashes, hashes) & starts_of_grams(found.first, n)[starts]
        starts, hashes = starts[hit], hashes[hit]
        np.add.at(change, starts, 1)
        np.add.at(change, starts + n, -1)
        low, high = np.searchsorted(window_hashes, hashes), np.searchsorted(window_hashes, hashes, "right")
        while len(low):  # a window may be in several items
            doc_of.append(text[starts])
            item_of.append(items[low])
            low = low + 1
            more = low < high
            low, high, starts = low[more], high[more], starts[more]
    covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    n_docs = len(batch)
    runs: list[list[dict]] = [[] for _ in range(n_docs)]
    edges = np.zeros(total + 1, bool)
    edges[found.first[:-1]] = True  # a run ends with its text
    begins = np.flatnonzero(covered[1:-1] & (~covered[:-2] | edges[:-1]))
    ends = np.flatnonzero(covered[1:-1] & (~covered[2:] | edges[1:])) + 1
    for b, e in zip(begins.tolist(), ends.tolist()):
        first = int(found.first[text[b]])
        runs[text[b]].append({"begin": b - first, "end": e - first})
    item_lists: list[list[int]] = [[] for _ in range(n_docs)]
    if doc_of:
        for d, i in np.unique(np.stack([np.concatenate(doc_of), np.concatenate(item_of)], 1), axis=0).tolist():
            item_lists[d].append(benchmark.item_ids[i])
    return pa.record_batch({
        "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
        "n_words": pa.array(found.counts, pa.int64()),
        "runs": pa.array(runs, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
        "items": pa.array(item_lists, pa.list_(pa.int64()))})


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS):
    """The benchmark in blocks of about ``block_chars`` characters, by hash of the item."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 1 + size // block_chars
    for number in range(count):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id"), F.lit(count)) == number).select("item_id", "text").collect()
        yield index_benchmark([r.item_id for r in rows], [r.text for r in rows])


def find_contamination(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Words of each document that lie in a passage of ``benchmark`` (item_id, text).

    Returns doc_id, text_key, n_words, runs (begin and end of hit words) and
    items (item_ids found), one row for each input row.  Null texts and texts
    without words hit nothing; an empty benchmark hits nothing; repeated rows
    give equal rows; other columns are ignored.  Runs of a large benchmark's
    blocks may overlap.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), whole_text().alias("text"))
    schema = "doc_id long, text_key long, n_words long, runs array<struct<begin:long,end:long>>, items array<long>"
    results = []
    for block in benchmark_blocks(benchmark, block_chars):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        results.append(map_texts(texts, lambda batch, shared=shared: find_passages(batch, shared.value), schema))
    if len(results) == 1:
        return results[0]
    blocks = [r.withColumn("block", F.lit(i)) for i, r in enumerate(results)]
    union = blocks[0]
    for block in blocks[1:]:
        union = union.unionByName(block)
    # A repeated row is in every block as often; its equal results count once and are repeated after.
    merged = union.groupBy("doc_id", "text_key", "n_words").agg(
        F.flatten(F.collect_set("runs")).alias("runs"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        F.sum(F.when(F.col("block") == 0, 1).otherwise(0)).cast("int").alias("repeats"))
    return merged.withColumn("repeats", F.explode(F.sequence(F.lit(1), F.col("repeats")))).drop("repeats")


def contamination_report(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Hit words and items of each document; contaminated if at least a twentieth of its words are hit."""
    found = find_contamination(docs, benchmark, block_chars)
    # Runs in order; each adds what lies behind the words counted so far.
    counted = F.aggregate(
        F.array_sort("runs"), F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("hit")),
        lambda a, r: F.struct(F.greatest(a["upto"], r["end"]).alias("upto"),
                              (a["hit"] + F.greatest(F.lit(0).cast("long"), r["end"] - F.greatest(a["upto"], r["begin"])))
                              .alias("hit")), lambda a: a["hit"])
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return (found.withColumn("n_hit", counted)
            .select("doc_id", "text_key", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(names, 256).alias("items_sha256"),
                    ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents, all columns kept; null texts and texts without words stay."""
    return join_rows(docs, contamination_report(docs, benchmark).filter("contaminated").select("doc_id", "text_key"), "left_anti")


def contamination_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination_report(documents(spark, data_dir), documents(spark, data_dir, "benchmark")).drop("text_key")

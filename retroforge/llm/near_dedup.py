"""Near-duplicate documents: MinHash signatures, joined within a Hamming distance.

Documents are linked if their sets of five-word shingles have a Jaccard
similarity of 0.75 or more; a group is what links connect.

1. Every set gets a signature of 64 symbols of 16 bits.  Two sets that are
   similar enough differ in at most 29 symbols but for about one pair in ten
   thousand.
2. Signatures are cut into 15 chunks.  Of 29 differing symbols at most one is in
   some chunk (pigeonhole), so leaving out each symbol of a chunk in turn gives
   keys of which any such pair shares one.
3. Within a key, signatures close enough connect into clusters.  Clusters may be
   too large but part no similar pair.
4. Within a cluster, whole shingle sets are compared, all pairs of a block at
   once as a matrix product.  Only links that connect the block are written.

Equal sets count as one from the start.  Keys and clusters beyond the size of a
block are dealt over several blocks; what stays unconnected then meets every
block of its cluster, so no link is lost and no group lands in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retroforge.llm.common import documents, join_rows, map_texts, whole_text
from retroforge.llm.textarrays import SPACES, Words, gram_hashes, mix, words
from retroforge.session import cut_lineage, scratch_path

SHINGLE = 5
SYMBOLS, DISTANCE, CHUNKS = 64, 29, 15
BLOCK = 400

_random = np.random.default_rng(11)
FACTORS = _random.integers(0, 2**31, SYMBOLS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
MASKS = _random.integers(0, 2**32, SYMBOLS, dtype=np.uint32)


def shingle_sets(found: Words) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, in order; a shorter text is one shingle."""
    grams, sets = gram_hashes(found.hashes, SHINGLE), []
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if b - a >= SHINGLE:
            sets.append(np.unique(grams[a:b - SHINGLE + 1]))
        else:
            sets.append(gram_hashes(found.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 16-bit symbols for each set; none is empty."""
    if not sets:
        return np.zeros((0, SYMBOLS), np.uint16)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    least = np.stack([np.minimum.reduceat((values ^ m) * f, first) for f, m in zip(FACTORS, MASKS)], axis=1)
    return (mix(least.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)


def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
    sets = shingle_sets(words(batch.column("text"), SPACES))
    full = [i for i, s in enumerate(sets) if len(s)]
    set_ids: list[int | None] = [None] * len(sets)
    signed: list[bytes | None] = [None] * len(sets)
    for i, signature in zip(full, signatures([sets[i] for i in full])):
        set_ids[i] = int.from_bytes(hashlib.blake2b(sets[i].tobytes(), digest_size=8).digest(), "little", signed=True)
        signed[i] = signature.tobytes()
    return pa.record_batch({"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                            "set_id": pa.array(set_ids, pa.int64()), "signature": pa.array(signed, pa.binary())})


def chunk_keys(signed: np.ndarray) -> np.ndarray:
    """For each signature, a key for every chunk with one of its symbols left out."""
    keys = []
    for chunk in np.array_split(np.arange(SYMBOLS), CHUNKS):
        for left_out in chunk:
            key = np.full(len(signed), left_out, np.uint64)
            for symbol in chunk[chunk != left_out]:
                key = key << np.uint64(16) ^ key >> np.uint64(48) ^ signed[:, symbol]
            keys.append(mix(key * np.uint64(SYMBOLS) + np.uint64(left_out)))
    return np.stack(keys, axis=1).view(np.int64)


def as_signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SYMBOLS)


def emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = chunk_keys(as_signatures(batch.column("signature")))
        yield pa.record_batch({"set_id": np.repeat(batch.column("set_id").to_numpy(), SYMBOLS), "key": keys.ravel()})


def connect(close: np.ndarray) -> np.ndarray:
    """The first member of the connected part that each row of a symmetric matrix belongs to."""
    labels = np.arange(len(close))
    while True:
        least = np.where(close, labels, len(close)).min(axis=1)
        least = np.minimum(labels, least)
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least


def close_signatures(group: pa.Table) -> np.ndarray:
    signed = as_signatures(group["signature"])
    return np.stack([(signed != row).sum(axis=1) <= DISTANCE for row in signed])


def similar_sets(sets: list[np.ndarray]) -> np.ndarray:
    """True for each pair of sets with a similarity of 0.75 or more."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[number] > 1
    column = (np.cumsum(times > 1) - 1)[number[shared]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[shared][order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    width = 8192
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        common += (held @ held.T).astype(np.int64)
    return 100 * common >= 75 * (sizes[:, None] + sizes[None, :] - common)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``part``, as one table for each part."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        part = batch.column("part").to_numpy()
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            if held and a < b and held[0].column("part")[0].as_py() != part[a]:
                yield pa.Table.from_batches(held)
                held = []
            if a < b:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def link_parts(rows: DataFrame, part: list[Column], close: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Links (a, b) that connect the members (set_id) of each part as ``close`` says: one less than members at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[list, list] = ([], [])
        for group in whole_groups(batches):
            if len(group) < 2:
                continue
            ids, first = group["set_id"].to_numpy(), connect(close(group))
            linked = first != np.arange(len(first))
            found[0].extend(ids[linked].tolist())
            found[1].extend(ids[first[linked]].tolist())
            if len(found[0]) > 50_000:
                yield pa.record_batch({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})
                found = ([], [])
        yield pa.record_batch({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})

    rows = rows.withColumn("part", F.xxhash64(*part))
    return rows.repartition("part").sortWithinPartitions("part", "set_id").mapInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(set_id, root) for everything in ``links``: each node moves to its least
    neighbour and links follow, until none is left between different nodes."""
    labels = None
    links = links.union(links.select("b", "a")).filter("a != b").distinct()
    while True:
        links = cut_lineage(links)
        if labels is not None and links.isEmpty():
            return labels
        moves = cut_lineage(links.groupBy("a").agg(F.least("a", F.min("b")).alias("to")))
        if labels is None:
            labels = moves.select(F.col("a").alias("set_id"), F.col("to").alias("root"))
        else:
            labels = labels.join(moves, labels.root == moves.a, "left").select(
                "set_id", F.coalesce("to", "root").alias("root"))
        labels = cut_lineage(labels)
        links = (links.join(moves, "a").select(F.col("to").alias("a"), "b")
                 .join(moves.select(F.col("a").alias("b"), F.col("to").alias("other")), "b")
                 .select("a", F.col("other").alias("b")).filter("a != b").distinct())


def candidate_clusters(sets: DataFrame) -> DataFrame:
    """Clusters (set_id, root) that part no two sets (set_id, signature) within the signature distance."""
    keys = sets.mapInArrow(emit_keys, "set_id long, key long")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("set_id").alias("least")).filter("members > 1")
    members = keys.join(shared, "key").join(sets, "set_id")
    block = F.pmod(F.xxhash64("set_id", "key"), F.ceil(F.col("members") / BLOCK))
    links = link_parts(members.select("set_id", "signature", "key", block.alias("block")),
                       [F.col("key"), F.col("block")], close_signatures)
    # The blocks of a key with many members may hold similar sets, so they are one cluster.
    across = members.filter(F.col("members") > BLOCK).select(F.col("set_id").alias("a"), F.col("least").alias("b"))
    return components(links.union(across))


def confirmed_links(texts: DataFrame) -> DataFrame:
    """Links between similar sets of each cluster (root, set_id, text), enough to connect its groups."""
    def close(group: pa.Table) -> np.ndarray:
        return similar_sets(shingle_sets(words(group["text"], SPACES)))

    sizes = texts.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    sized = texts.join(sizes, "root")
    links = link_parts(sized.filter(F.col("members") <= BLOCK).drop("members"), [F.col("root")], close)
    large = sized.filter(F.col("members") > BLOCK).withColumn("blocks", F.ceil(F.col("members") / BLOCK)).drop("members")
    if large.isEmpty():
        return links

    # Two deals into blocks connect most of a large group.
    def block(deal: int) -> Column:
        return F.pmod(F.xxhash64("set_id", F.lit(deal)), F.col("blocks"))

    dealt = cut_lineage(link_parts(large, [F.col("root"), block(0)], close)
                        .union(link_parts(large, [F.col("root"), block(1)], close)))
    found = components(dealt).withColumnRenamed("root", "group")
    grouped = (large.select("root", "set_id").join(found, "set_id", "left")
               .withColumn("group", F.coalesce("group", "set_id")))
    most = (grouped.groupBy("root", "group").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("root").agg(F.max_by("group", F.struct("n", "group")).alias("main")))
    # What is not in the main group of its cluster meets every block.
    rest = grouped.join(most, "root").filter("group != main").select("root", "set_id")
    rest_parts = cut_lineage(rest.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("rest_blocks")))
    here = (large.join(rest_parts, "root").withColumn("mine", block(0))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rest_blocks") - 1))))
    there = (large.join(rest, ["root", "set_id"]).join(rest_parts, "root")
             .withColumn("other", F.pmod(F.xxhash64("set_id"), F.col("rest_blocks")))
             .withColumn("mine", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    met = here.select("root", "mine", "other", "set_id", "text").union(there.select("root", "mine", "other", "set_id", "text"))
    return links.union(dealt).union(link_parts(met, [F.col("root"), F.col("mine"), F.col("other")], close))


def near_copies(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` with its group of near copies.

    Returns doc_id, text_key, n_shingles, component_id (the least doc_id of the
    group) and kept (whether that is the row's own).  Words are parted by white
    space, A-Z in lower case.  Texts that are null or without words are alone in
    their groups.  Repeated rows share a group and are all kept or not.  A null
    doc_id is never the least if the group has another.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), whole_text().alias("text"))
    path = scratch_path(spark, "signatures")
    map_texts(texts, sign, "doc_id long, text_key long, n_shingles long, set_id long, signature binary").write.parquet(path)
    signed = spark.read.parquet(path)
    sets = signed.filter("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_key")).alias("row"), F.first("signature").alias("signature"))
    clusters = candidate_clusters(sets.select("set_id", "signature"))
    wanted = clusters.join(sets.select("set_id", "row.*"), "set_id")
    cluster_texts = (texts.join(wanted.hint("merge").withColumnsRenamed({"doc_id": "_id", "text_key": "_key"}),
                                F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
                     .select("root", "set_id", "text").dropDuplicates(["set_id"]))
    text_path = scratch_path(spark, "cluster-texts")
    cluster_texts.write.parquet(text_path)
    groups = components(confirmed_links(spark.read.parquet(text_path)))
    placed = signed.drop("signature").join(groups, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = placed.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return (placed.join(least, "root", "left")
            .withColumn("component_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least")))
            .select("doc_id", "text_key", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns kept.

    Null texts and texts without words are near copies of nothing and stay; repeated rows stay or go together.
    """
    return join_rows(docs, near_copies(docs).filter("kept").select("doc_id", "text_key"), "left_semi")


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_copies(documents(spark, data_dir)).drop("text_key")

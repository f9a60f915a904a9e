"""Score texts with a smoothed bigram model as a weighted backoff automaton.

Each word is a state.  An arc leads from a state to the next word with the
bigram's log-probability; where there is none, a failure arc with the state's
backoff weight leads to the root, which has every word.  As a state is just the
word before, all steps of a text are looked up at once and their weights added.

All training words are counted, and every bigram seen LEAST_COUNT times is an
arc, whatever the size of the corpus.  Tasks hold the weights of words and arcs
above a fixed share of all words (a million of each at most); the many rare ones
are in a table that grows with the corpus and is joined to the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retroforge.llm.common import documents, pieces, whole_text
from retroforge.llm.textarrays import SPACES, Words, gram_hashes, words
from retroforge.session import scratch_path

#: How often a bigram is seen to be an arc, and what is taken off its count for unseen ones.
LEAST_COUNT, DISCOUNT = 2, 0.5

#: Share of all words from which tasks hold a word or an arc in memory; the others are joined.
HELD_SHARE = 1e-6

#: Rounds in which rare words and arcs are looked up: each shuffles its part of them.
LOOK_UP_ROUNDS = 4

#: Stands for the end of a text, which counts as a word.
END = np.uint64(1)


def with_ends(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and where each text begins."""
    return np.insert(found.hashes, found.first[1:], END), found.first + np.arange(len(found.first))


def bigrams(found: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word with the next, and whether both are in one text."""
    within = np.ones(max(len(found) - 1, 0), bool)
    within[first[1:-1] - 1] = False
    return gram_hashes(found, 2), within


def count_by_task(texts: DataFrame, keys: Callable[[pa.RecordBatch], list[np.ndarray]], names: list[str],
                  held: int = 2_000_000) -> DataFrame:
    """How often each key occurs; tasks sum up what they can hold before the shuffle.

    ``keys`` gives 64-bit hashes of the keys, then the columns ``names`` that make up a key.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = [np.zeros(0, np.uint64)] * (len(names) + 1), np.zeros(0, np.int64)
        waiting: list[list[np.ndarray]] = []

        def merged() -> tuple[list[np.ndarray], np.ndarray]:
            columns = [np.concatenate(parts) for parts in zip(known, *waiting)]
            _, at, number, times = np.unique(columns[0], return_index=True, return_inverse=True, return_counts=True)
            times[number[:len(counts)]] += counts - 1
            return [c[at] for c in columns], times

        def rows() -> pa.RecordBatch:
            return pa.record_batch([*(c.view(np.int64) for c in known[1:]), counts], [*names, "n"])

        for batch in pieces(batches):
            waiting.append(keys(batch))
            if sum(len(w[0]) for w in waiting) > held:
                known, counts = merged()
                waiting = []
                if len(counts) > held:
                    yield rows()
                    known, counts = [c[:0] for c in known], counts[:0]
        known, counts = merged()
        yield rows()

    schema = ", ".join(f"{name} long" for name in [*names, "n"])
    return texts.mapInArrow(run, schema).groupBy(*names).agg(F.sum("n").alias("n"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new scratch folder and read from there; its shuffle files are freed at once."""
    spark, clean_up = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    path, before = scratch_path(spark, name), spark.conf.get(clean_up, None)
    spark.conf.set(clean_up, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(clean_up)
        else:
            spark.conf.set(clean_up, before)
    return spark.read.schema(df.schema).parquet(path)


def numbers_of(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """The place of each value among ``sorted_values``, -1 where it is missing."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[at] == values, at, -1)


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hashes that ``bigrams`` gives for these pairs of words."""
    return gram_hashes(np.column_stack([first, second]).view(np.uint64).ravel(), 2)[::2]


def arc_weights(times: np.ndarray, spare: np.ndarray, share: np.ndarray) -> np.ndarray:
    """What an arc adds to the log10-probability of going by the root.

    Absolute discounting: the bigram's share is (times - DISCOUNT) / count of its first
    word, and what all arcs of that word leave over (``spare``) goes by the next word's share.
    """
    return np.log10(1 + (times - DISCOUNT) / (spare * share))


@dataclass
class Automaton:
    """Frequent words by hash with their log-probabilities at the root and backoff weights,
    frequent arcs by hash with what they add, and the root's log-probability of an unseen word."""

    hashes: np.ndarray
    root: np.ndarray
    backoff: np.ndarray
    arcs: np.ndarray
    added: np.ndarray
    unseen: float


def columns_of(df: DataFrame, *order: str) -> list[np.ndarray]:
    """The columns of a small table as arrays."""
    return [c.to_numpy() for c in df.select(*order).toArrow().columns]


def build_automaton(vocabulary: DataFrame, pairs: DataFrame, n: int, distinct: int) -> Automaton:
    """The part of the model that every task holds."""
    total = n + distinct + 1
    key, count, spare = columns_of(vocabulary.filter(F.col("n") >= n * HELD_SHARE), "key", "n", "spare")
    order = np.argsort(key.view(np.uint64))
    hashes, count, spare = key.view(np.uint64)[order], count[order], spare[order]
    first, second, times = columns_of(pairs.filter(F.col("n") >= n * HELD_SHARE), "first", "second", "n")
    # Both words of a frequent bigram are as frequent.
    a, b = numbers_of(first.view(np.uint64), hashes), numbers_of(second.view(np.uint64), hashes)
    arcs = pair_hashes(first, second)
    by_hash = np.argsort(arcs)
    return Automaton(hashes, np.log10((count + 1) / total), np.log10(spare / count), arcs[by_hash],
                     arc_weights(times, spare[a], (count[b] + 1) / total)[by_hash], -math.log10(total))


def held_out() -> Column:
    """A seventh of the documents, by checksum of their id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


@dataclass
class Model:
    """``vocabulary`` has key, n and spare (what the arcs of a word leave of its count),
    ``pairs`` has first, second and n of each arc."""

    automaton: Automaton
    vocabulary: DataFrame
    pairs: DataFrame
    n: int
    distinct: int

    def rare_weights(self) -> DataFrame:
        """Words and arcs that tasks do not hold: key, known (1 for words), and what each adds to base and path."""
        total, least = self.n + self.distinct + 1, self.n * HELD_SHARE

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                first, second, times, spare, count = (c.to_numpy() for c in batch.columns)
                if len(first):
                    added = arc_weights(times, spare, (count + 1) / total)
                    none = np.zeros(len(first))
                    yield pa.record_batch([pair_hashes(first, second).view(np.int64), none.astype(np.int64), none, added],
                                          ["key", "known", "base", "path"])

        # Frequent words have many arcs: the merge join lets Spark split them.
        before = self.vocabulary.select(F.col("key").alias("first"), "spare").hint("merge")
        after = self.vocabulary.select(F.col("key").alias("second"), F.col("n").alias("count")).hint("merge")
        arcs = (self.pairs.filter(F.col("n") < least).join(before, "first").join(after, "second")
                .select("first", "second", "n", "spare", "count").mapInArrow(weigh, "key long, known long, base double, path double"))
        base = F.log10(F.col("n") + 1)
        return self.vocabulary.filter(F.col("n") < least).select(
            "key", F.lit(1).cast("long").alias("known"), base.alias("base"),
            (base + F.log10(F.col("spare") / F.col("n"))).alias("path")).union(arcs)


def train(docs: DataFrame) -> Model:
    """Count all words and bigrams of ``docs`` (text) and build the automaton."""
    texts = docs.select(whole_text().alias("text"))

    def single(batch: pa.RecordBatch) -> list[np.ndarray]:
        found, _ = with_ends(words(batch.column("text"), SPACES))
        return [found, found]

    def double(batch: pa.RecordBatch) -> list[np.ndarray]:
        found, first = with_ends(words(batch.column("text"), SPACES))
        hashes, within = bigrams(found, first)
        return [hashes[within], found[:-1][within], found[1:][within]]

    # Few bigrams recur within a task, so holding more of them would only take memory.
    pairs = stored(count_by_task(texts, double, ["first", "second"], held=400_000).filter(F.col("n") >= LEAST_COUNT), "bigrams")
    taken = pairs.groupBy(F.col("first").alias("key")).agg(F.sum(F.col("n") - DISCOUNT).alias("taken"))
    vocabulary = stored(count_by_task(texts, single, ["key"]).join(taken.hint("merge"), "key", "left").select(
        "key", "n", (F.col("n") - F.coalesce("taken", F.lit(0.0))).alias("spare")), "words")
    sums = vocabulary.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).first()
    n, distinct = sums.n or 0, sums.distinct
    return Model(build_automaton(vocabulary, pairs, n, distinct), vocabulary, pairs, n, distinct)


def look_up(asked: DataFrame, weights: DataFrame) -> DataFrame:
    """Sums of the weights that each row asks for: row, more_known, more_base and more_path.

    Keys are dealt over rounds by their value, and a round's shuffle files are freed before the next.
    Weights are the smaller side, with one row a key, so tasks hash their part of them and sort nothing.
    """
    sums = {"known": "more_known", "base": "more_base", "path": "more_path"}
    rounds = []
    for number in range(LOOK_UP_ROUNDS):
        mine = F.pmod("key", F.lit(LOOK_UP_ROUNDS)) == number
        found = asked.filter(mine).join(weights.filter(mine).hint("shuffle_hash"), "key")
        rounds.append(stored(found.groupBy("row").agg(*[F.sum(c).alias(c) for c in sums]), "rare-scores"))
    return reduce(DataFrame.union, rounds).groupBy("row").agg(*[F.sum(c).alias(name) for c, name in sums.items()])


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Log10-probabilities of each text, one row for each input row.

    Returns doc_id, n_tokens (words and one end), n_known (seen in training),
    base_score (single words, one added to each count) and score (the automaton's).
    Null texts are empty: only their end is scored.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.automaton)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with the sums of what is held here, and one for each other word or bigram in it."""
        automaton = shared.value
        for batch in pieces(batches):
            found, first = with_ends(words(batch.column("text"), SPACES))
            number = numbers_of(found, automaton.hashes)
            rare = number < 0
            base, path = np.full(len(found), automaton.unseen), np.full(len(found), automaton.unseen)
            base[~rare] = automaton.root[number[~rare]]
            path[~rare] = base[~rare] + automaton.backoff[number[~rare]]
            hashes, within = bigrams(found, first)
            arc = numbers_of(hashes, automaton.arcs)
            held = within & (arc >= 0)
            path[:-1][held] += automaton.added[arc[held]]
            text, rows = np.repeat(np.arange(len(batch)), np.diff(first)), batch.column("row").to_numpy()
            asked = within & (arc < 0)
            keys = np.concatenate([found[rare], hashes[asked]]).view(np.int64)
            places = np.concatenate([text[rare], text[:-1][asked]])
            n_texts, none = len(batch), pa.nulls(len(keys), pa.int64())
            sums = [np.add.reduceat(x, first[:-1]) for x in (base, path)]
            yield pa.record_batch({
                "row": np.concatenate([rows, rows[places]]),
                "key": pa.concat_arrays([pa.nulls(n_texts, pa.int64()), pa.array(keys)]),
                "doc_id": pa.concat_arrays([batch.column("doc_id"), none]),
                "n_tokens": pa.concat_arrays([pa.array(np.diff(first)), none]),
                "n_frequent": pa.concat_arrays([pa.array(np.add.reduceat(~rare, first[:-1], dtype=np.int64)), none]),
                "base": pa.concat_arrays([pa.array(sums[0]), none.cast(pa.float64())]),
                "path": pa.concat_arrays([pa.array(sums[1]), none.cast(pa.float64())])})

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                        whole_text().alias("text"))
    written = stored(texts.mapInArrow(run, "row long, key long, doc_id long, n_tokens long, n_frequent long, "
                                           "base double, path double"), "text-scores")
    rare = look_up(written.filter("key is not null").select("row", "key"), stored(model.rare_weights(), "rare-weights"))
    return (written.filter("key is null").join(rare, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
                    (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
                    (F.col("path") + F.coalesce("more_path", F.lit(0.0))).alias("score")))


def score_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of those not held out."""
    docs = documents(spark, data_dir)
    model = train(docs.filter(~held_out()))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n).cast("long").alias("train_tokens"), "base_score", "score")

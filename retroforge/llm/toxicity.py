"""Score texts for toxicity by misspelled lexicon terms and their context.

The lexicon is learned from labelled documents: words, and stems that take many
endings, which toxic documents hold far more often.  Its trie is intersected
with Levenshtein automata of one error, so a single pass over a word finds the
term that it misspells.  Hits are weighed in windows of neighbouring words;
a hit between quotation marks counts as quoted, not as abuse.  A logistic
regression on these scores gives the probability.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retroforge.llm.common import documents, map_texts, whole_text

#: At most about so many labelled documents of each class, of at most so many
#: characters each, are collected to learn from.
TRAINING_ROWS = 1500
TRAINING_CHARS = 20_000

WORD = re.compile(r"[^\W_]+")
STEM_LENGTHS = range(4, 8)
QUOTES = "\"“”„«»"
CONTEXT_WORDS = 12

#: Log-likelihood ratio from which a term is unlikely to favour toxic texts by chance.
EVIDENCE = 7.0


@dataclass
class Lexicon:
    """Terms with weights, as a trie that finds them with up to one error.

    A term that ends in ``*`` is a stem.  Stems, terms of fewer than five letters
    and those in ``strict`` must be spelled right.  The automaton's states are sets of trie nodes with their
    errors so far; each is built when a text first reaches it.
    """

    weights: dict[str, float]
    strict: set[str] = field(default_factory=set)
    children: list[dict[str, int]] = field(default_factory=lambda: [{}])
    ends: dict[int, str] = field(default_factory=dict)
    states: list[tuple] = field(default_factory=list)
    numbers: dict[tuple, int] = field(default_factory=dict)
    arcs: list[dict[str, int]] = field(default_factory=list)
    seen: dict[str, tuple | None] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for term in self.weights:
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            if node not in self.ends or self.weights[term] > self.weights[self.ends[node]]:
                self.ends[node] = term
        self._number({0: 0}, None)

    def _number(self, nodes: dict[int, int], stem: str | None) -> int:
        """The state of these nodes and errors, with letters left out of the word as one more error."""
        for node, errors in list(nodes.items()):
            if not errors:
                for child in self.children[node].values():
                    nodes.setdefault(child, 1)
        for node, errors in nodes.items():
            term = self.ends.get(node, "")
            if term.endswith("*") and not errors and (stem is None or self.weights[term] > self.weights[stem]):
                stem = term
        state = (stem, tuple(sorted(nodes.items())))
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.arcs.append({})
        return self.numbers[state]

    def _step(self, number: int, letter: str) -> int:
        stem, nodes = self.states[number]
        after: dict[int, int] = {}
        for node, errors in nodes:
            if letter in self.children[node]:
                child = self.children[node][letter]
                after[child] = min(errors, after.get(child, 1))
            if not errors:
                for other in (node, *self.children[node].values()):  # an extra letter, or another one
                    after.setdefault(other, 1)
        self.arcs[number][letter] = self._number(after, stem)
        return self.arcs[number][letter]

    def find(self, word: str) -> tuple[str, int] | None:
        """The heaviest term that ``word`` spells, or misspells by one letter, and the errors."""
        if word in self.seen:
            return self.seen[word]
        number = 0
        for letter in word:
            following = self.arcs[number].get(letter)
            number = self._step(number, letter) if following is None else following
            if not self.states[number][1]:
                break
        stem, nodes = self.states[number]
        found = [(1, self.weights[stem], stem, 0)] if stem else []
        for node, errors in nodes:
            term = self.ends.get(node, "*")
            if not term.endswith("*") and (not errors or len(term) >= 5 and term not in self.strict):
                found.append((1 - errors, self.weights[term], term, errors))
        if len(self.seen) > 200_000:
            self.seen.clear()
        self.seen[word] = max(found)[2:] if found else None
        return self.seen[word]


def quoted(text: str, start: int, end: int) -> bool:
    """True if the line has a quotation mark within 80 characters on either side."""
    before = text[max(0, start - 80):start].rpartition("\n")[2]
    after = text[end:end + 80].partition("\n")[0]
    return sum(map(before.count, QUOTES)) % 2 == 1 and any(q in after for q in QUOTES)


def features(text: str, lexicon: Lexicon) -> list[float]:
    """What the regression sees of a text: abuse in the worst window, in all, for
    each hundred words; quoted terms; and how many different terms."""
    words = WORD.findall(text.lower())
    find = lexicon.find
    hits = [(i, *found) for i, found in enumerate(map(find, words)) if found]
    if not hits:
        return [0.0] * 5
    spans = None
    if any(q in text for q in QUOTES):
        spans = [m.span() for m in WORD.finditer(text)]
        spans = spans if len(spans) == len(words) else None  # lower case may change the number of words
    abuse, quotation, terms = [], 0.0, set()
    for i, term, _ in hits:
        weight = lexicon.weights[term]
        if spans and quoted(text, *spans[i]):
            quotation += weight
        else:
            abuse.append((i, weight))
            terms.add(term)
    worst = held = first = 0.0
    first = 0
    for i, weight in abuse:
        held += weight
        while abuse[first][0] < i - CONTEXT_WORDS:
            held -= abuse[first][1]
            first += 1
        worst = max(worst, held)
    total = sum(w for _, w in abuse)
    return [worst, np.log1p(total), 100 * total / (len(words) + 20), np.log1p(quotation), float(len(terms))]


def first_of_copies(texts: list[str], seeds: int = 4) -> list[bool]:
    """Whether each text shares none of its least hashes of five words with a text before it.

    Copies would count a chance word many times over as evidence.
    """
    seen, fresh = set(), []
    for text in texts:
        words = WORD.findall(text.lower())
        runs = [" ".join(words[i:i + 5]).encode() for i in range(max(1, len(words) - 4))]
        least = {(seed, min(zlib.crc32(run, seed) for run in runs)) for seed in range(seeds)}
        fresh.append(not least & seen)
        seen |= least
    return fresh


def learn_lexicon(texts: list[str], toxic: np.ndarray) -> Lexicon:
    """Words that tell toxic from clean texts, and stems that do so better than any word with the same first four letters.

    Words stay beside their stem: only they are found when misspelled.  A term that clean texts often seem to misspell has lookalikes, and is taken only as it is spelled.
    """
    counts = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, toxic):
        words = set(WORD.findall(text.lower()))
        counts[label].update(words | {w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) > n})
    n1, n0 = toxic.sum(), len(toxic) - toxic.sum()
    best: dict[str, tuple] = {}
    weights: dict[str, float] = {}
    for term, p in counts[1].items():
        n = counts[0][term]
        odds = np.log((p + 0.5) / (n1 + 1) / ((n + 0.5) / (n0 + 1)))
        if odds > 1.5:
            chance = n1 / len(toxic)
            evidence = p * np.log(p / (p + n) / chance) + (n and n * np.log(n / (p + n) / (1 - chance)))
            if evidence > EVIDENCE:
                best[term[:4]] = max(best.get(term[:4], (0,)), (evidence, not term.endswith("*"), len(term), term))
                weights[term] = float(min(odds, 6))
    stems = {term for *_, term in best.values()}
    lexicon = Lexicon({term: weight for term, weight in weights.items() if not term.endswith("*") or term in stems})
    lookalikes = Counter()
    for text, label in zip(texts, toxic):
        if not label:
            lookalikes.update({f[0] for f in map(lexicon.find, set(WORD.findall(text.lower()))) if f and f[1]})
    lexicon.strict = {term for term, n in lookalikes.items() if n > n0 / 1000}
    lexicon.seen.clear()
    return lexicon


@dataclass
class Model:
    lexicon: Lexicon
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        x = np.array([features(t, self.lexicon) for t in texts]).reshape(-1, len(self.centre))
        return 1 / (1 + np.exp(-np.clip((x - self.centre) / self.scale @ self.weights[1:] + self.weights[0], -30, 30)))


def fit(texts: list[str], toxic: list[int], importance: list[float]) -> Model:
    """Learn the lexicon on half of the texts and the regression on the other half,
    so that its weights hold for texts that the lexicon has not seen.

    ``importance`` makes up for classes of which fewer rows were taken.
    Without both classes every score is 0.
    """
    y, importance = np.array(toxic, int), np.array(importance)
    if len(set(toxic)) < 2:
        return Model(Lexicon({}), np.zeros(5), np.ones(5), np.array([-30.0] + [0.0] * 5))
    fresh = np.array(first_of_copies(texts))
    half = np.arange(len(y)) % 2 == 0
    rows = []
    for learned, weighed in ((half, ~half), (~half, half)):
        lexicon = learn_lexicon([t for t, u in zip(texts, learned & fresh) if u], y[learned & fresh])
        rows += [(i, features(texts[i], lexicon)) for i in np.flatnonzero(weighed)]
    x = np.array([f for _, f in sorted(rows, key=lambda r: r[0])])
    centre, scale = x.mean(0), x.std(0) + 1e-3
    z = np.c_[np.ones(len(x)), (x - centre) / scale]
    weights, ridge = np.zeros(z.shape[1]), np.diag([1e-3] + [1.0] * (z.shape[1] - 1))
    for _ in range(25):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        slope = importance * p * (1 - p)
        weights = weights + np.linalg.solve(z.T * slope @ z + ridge, z.T @ (importance * (y - p)) - ridge @ weights)
    return Model(learn_lexicon([t for t, u in zip(texts, fresh) if u], y[fresh]), centre, scale, weights)


def held_out() -> Column:
    """A fifth of the documents, by checksum of their id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit on labelled documents that are not held out, about ``rows`` of each class by hash."""
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    counts = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    part = {k: min(1.0, rows / n) for k, n in counts.items()}
    share = F.when(F.col("toxic") == 1, part.get(1, 1.0)).otherwise(part.get(0, 1.0))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("doc_id", "toxic")
    sample = (docs.filter(F.length("text") <= TRAINING_CHARS).select("doc_id", "text")
              .join(broadcast_labels(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").collect())
    return fit([r.text for r in sample], [r.toxic for r in sample], [1 / part[r.toxic] for r in sample])


def broadcast_labels(chosen: DataFrame) -> DataFrame:
    """The chosen labels are at most a few thousand rows, so they go to every task."""
    return F.broadcast(chosen.dropDuplicates(["doc_id"]))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from 0.5) for each row.

    Null and empty texts have no terms and get the score of such texts.  Only
    the text bears on the score; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        score = shared.value.score(batch.column("text").to_pylist())
        return pa.record_batch({"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                                "score": score, "predicted": (score >= 0.5).astype(np.int32)})

    texts = docs.select("doc_id", held_out().alias("held_out"), whole_text().alias("text"))
    return map_texts(texts, run, "doc_id long, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without documents that score 0.5 or more, all columns kept; null texts are scored as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(shared.value.score([t or "" for t in batch.column("text").to_pylist()]) < 0.5))

    return map_texts(docs, run, docs.schema)


def score_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the table of labels."""
    docs = documents(spark, data_dir)
    return score_toxicity(docs, fit_on_labels(docs, documents(spark, data_dir, "labels")))

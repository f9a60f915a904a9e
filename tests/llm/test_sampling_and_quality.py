"""Resampling, the quality classifier and the filter audit, on small tables with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from itertools import permutations

import numpy as np
import pytest

from retroforge.llm import filter_audit, quality, resampling

SCHEMA = "doc_id long, text string, lang string, n long, part string, digit long, failed string"


def prose(seed: int, n: int, letters: str = "abcdefghij") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(n))


def table(spark, texts, langs=("en",)):
    """Documents with further columns, named as the operators name columns of their own."""
    return spark.createDataFrame([(i, t, langs[i % len(langs)], 0, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA)


TEXTS = [None, "", " \n", prose(1, 250), prose(1, 250), prose(2, 250).upper(), prose(3, 210) + " $", "a b " * 150, "a b " * 150,
         "Ünï Wörds " * 30, prose(4, 30), prose(5, 5000), "x" * 9000, prose(6, 19), prose(7, 20), ""]


def brute_audit(rows, labels):
    """Apply the filters one after another, in every order."""
    def fails(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                "E": any((u or "") == text and j < doc_id for j, u, _ in rows)}

    out = {}
    for part in {lang or "" for *_, lang in rows}:
        docs = [(i, fails(i, t or "")) for i, t, lang in rows if (lang or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if f[name]]
                redundant = sum(f[name] for _, f in docs) - len(gone)
                left = [(i, f) for i, f in left if not f[name]]
                removed_by[name] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), redundant, sum(f[name] and sum(f.values()) == 1 for _, f in docs),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return out


def test_audit_matches_filters_applied_in_turn(spark):
    langs = ("en", None, "de")
    labels = {i: (i % 2, i % 3 and 1) for i in range(0, 14)} | {3: (None, None)}
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(table(spark, TEXTS, langs), marks).collect()
    got = {(r.part, r.filter_order, r.step): list(r[3:]) for r in rows}
    assert len(rows) == len(got) == 3 * 600
    assert got == brute_audit([(i, t, langs[i % 3]) for i, t in enumerate(TEXTS)], labels)


def test_audit_of_repeated_rows(spark):
    docs = table(spark, ["one text", "one text"])
    rows = filter_audit.audit_filters(docs.union(docs), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    first = rows.filter("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed) == (2, 2)


def test_counts_do_not_spill_over():
    many = 2**62
    total = many * filter_audit.step_outcomes(3) + filter_audit.step_outcomes(31)
    counts = filter_audit.counts_of(total)
    assert counts[0, 0].tolist() == [0, many + 1, 0, 0] and counts[0, 1].tolist() == [0, 0, many + 1, 0]
    assert counts[0, 4].tolist() == [0, 0, 1, 0]


def brute_resample(texts, target, percent=10, min_words=20):
    def buckets(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [zlib.crc32(w.encode()) % 10000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]

    s, t = np.zeros(10000), np.zeros(10000)
    for side, counts in ((texts, s), (target, t)):
        for text in side:
            for b in buckets(text):
                counts[b] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (s.sum() + 10000) / ((a + 1) * (t.sum() + 10000)))) for a, b in zip(s, t)]
    rows = []
    for i, text in enumerate(texts):
        found = buckets(text)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    longer = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k for k, r in enumerate(longer[:percent * len(longer) // 100], 1)}
    return {(*r, ranks.get(r[0])) for r in rows}


def test_resampling_matches_a_plain_sort(spark):
    texts = TEXTS + [prose(i, 15 + i % 40, "abc") for i in range(200)]
    target = [prose(900, 300, "abcd"), None, "Ünï"]
    rows = resampling.resample(table(spark, texts), table(spark, target)).collect()
    assert {tuple(r) for r in rows} == brute_resample(texts, target)
    drawn = resampling.draw_documents(table(spark, texts), table(spark, target), 50)
    assert drawn.columns == table(spark, []).columns and 80 < drawn.count() < 110


@pytest.mark.parametrize("block_bits", [2, 12])
def test_radix_ranks(spark, monkeypatch, block_bits):
    monkeypatch.setattr(resampling, "BLOCK_BITS", block_bits)
    r = random.Random(0)
    values = [(r.choice([-2**63, -1, 0, 7, 2**63 - 1, 1 << 20]), i if i % 9 else -i) for i in range(300)]
    rows = resampling.radix_ranks(spark.createDataFrame(values, "a long, b long"), ["a", "b"]).collect()
    assert [(x.a, x.b) for x in sorted(rows, key=lambda x: x.rank)] == sorted(values)
    assert sorted(x.rank for x in rows) == list(range(1, 301))
    same = resampling.radix_ranks(spark.createDataFrame([(5, 5)] * 40, "a long, b long"), ["a", "b"])
    assert sorted(x.rank for x in same.collect()) == list(range(1, 41))


def test_quality_on_texts_held_out(spark):
    texts = [prose(i, 20 + i % 90) if i % 3 else prose(i, 20 + i % 90).replace(" ", "$$ ") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(3, None)], "doc_id long, quality int")
    docs = table(spark, texts + [None, "", "z" * 300_000])
    rows = quality.score_quality(docs, quality.fit_on_labels(docs, labels)).collect()
    assert len(rows) == 603 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert len(held) > 80 and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert sum(r.predicted == (r.doc_id % 3 > 0) for r in held) >= 0.97 * len(held)


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(1, 0), (2, 1), (3, 0), (4, 1)]])
def test_quality_with_few_labels(spark, labels):
    docs = table(spark, ["one", "two", "three", "four", None])
    model = quality.fit_on_labels(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert quality.score_quality(docs, model).count() == 5


def test_empty_tables(spark):
    none = table(spark, [])
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(none, marks).count() == 0
    assert resampling.resample(none, none).count() == 0
    assert quality.score_quality(none, quality.fit_on_labels(none, marks)).count() == 0

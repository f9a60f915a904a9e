"""The corpus pipeline and its stages, on made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id long, _key long, key_id long, _key_text string"


def prose(seed: int, n: int = 60) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Texts 0 to 299, every fifth with an insult; then copies, near copies, a benchmark passage and odd rows."""
    path = tmp_path_factory.mktemp("corpus")
    passage = prose(5000, 40)
    texts = [prose(i) + (" you blorgface" if i % 5 == 0 else "") for i in range(300)]
    texts += [texts[1], texts[2] + " more", f"{prose(6000, 20)} {passage}", None, "", "  \n", "word"]
    rows = [(i, t, "en", "ab"[i % 2], 0, 1, 2, 3, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows + [rows[3]], SCHEMA).write.parquet(f"{path}/documents.parquet")  # one row is repeated
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/none.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int") \
         .write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_takes_out_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        ids = [r.doc_id for r in kept.select("doc_id").collect()]
        gone[name] = sorted(set(range(307)) - set(ids))
        assert len(ids) == len(set(ids)) + (name != "exact_dedup")  # only exact copies include the repeated row
    assert gone == {"toxicity": list(range(0, 300, 5)), "exact_dedup": [1, 303], "near_dedup": [300, 301],
                    "decontamination": [302]}


def test_pipeline(spark, folder):
    mixed = corpus_pipeline.run(spark, folder).collect()
    ids = sorted(r.doc_id for r in mixed)
    assert len(ids) == len(set(ids)) and not set(ids) & ({*range(0, 300, 5)} | {1, 301, 302, 303, 304, 305})
    assert all(0 < r.taken <= 3 * len(r.text.split()) for r in mixed)
    words = {source: sum(r.taken for r in mixed if r.source == source) for source in "ab"}
    assert words["b"] == pytest.approx(2 * words["a"], rel=0.01)


def test_stages_of_an_empty_table(spark, folder):
    none = spark.read.parquet(f"{folder}/none.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0

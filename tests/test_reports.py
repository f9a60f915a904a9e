"""Lookups and reports written and read back, and the metrics of a trained model."""

from __future__ import annotations

import json

import pytest
from retroforge.sources import reports


def test_lookup_texts_come_back_unchanged(spark, tmp_path):
    # Made-up record ids and reaction texts with characters that JSON must escape.
    rows = [(1, 'a"b\\c', ["x\n1", "é\u0001"]), (1, "A", ["2"]), (1, "a", ["3", "3"]), (2, "a", ["4"])]
    index = spark.createDataFrame(rows, "batch int, reaction_hash string, ids array<string>")
    reports.write_lookups(index, str(tmp_path / "lookups"), "batch")
    for file in (tmp_path / "lookups").glob("*/part-*"):
        assert json.loads(file.read_text())
    back = {tuple(r) for r in reports.read_lookups(spark, str(tmp_path / "lookups")).collect()}
    assert back == {(b, h, i, x) for b, h, ids in rows for i, x in enumerate(ids)}


def test_reports_are_cut_by_size_and_read_back(spark, tmp_path):
    rows = spark.createDataFrame([(f"r{i}", i, None if i % 2 else f"t {i}") for i in range(5)],
                                 "rxn_id string, `rank of-x` int, text string")
    reports.write_reports(rows, str(tmp_path / "reports"), "rxn_id", size=2)
    back = reports.read_reports(spark, str(tmp_path / "reports"), {"rank of-x": "int", "text": "string"})
    assert back.columns == ["report", "position", "rank_of_x", "text"]
    assert sorted(map(tuple, back.collect())) == [(i // 2, i % 2, i, None if i % 2 else f"t {i}") for i in range(5)]


def test_report_with_lists_of_different_length_is_an_error(spark, tmp_path):
    (tmp_path / "report.json").write_text('{"a": [1, 2], "b": [1]}')
    with pytest.raises(Exception, match="differ in length"):
        reports.read_reports(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()


def test_large_lookup_is_split_into_valid_files(spark, tmp_path):
    rows = [("a", f"h{i}", [f"r{i}", f"s{i}"]) for i in range(300)] + [("b", "h1", ["x"])]
    index = spark.createDataFrame(rows, "day string, reaction_hash string, ids array<string>")
    path = str(tmp_path / "lookups")
    reports.write_lookups(index, path, "day", file_bytes=1000)
    files = [f.read_text() for f in (tmp_path / "lookups").glob("day=a/**/part-*")]
    assert len(files) > 3 and max(map(len, files)) < 3000
    assert sum(len(json.loads(f)) for f in files) == 300
    found = reports.read_lookups(spark, path)
    assert found.columns == ["day", "reaction_hash", "position", "id"]
    assert sorted(map(tuple, found.collect())) == sorted((d, h, i, x) for d, h, ids in rows for i, x in enumerate(ids))

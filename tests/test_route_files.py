"""Route files: JSON arrays cut anywhere, and trees written and read back."""

from __future__ import annotations

import gzip
import json

import pytest
from retroforge.sources.routes import read_routes

# Made-up trees with marks and escapes inside their texts.
TREES = [{"smiles": 'a"]}[\\', "children": [{"type": "é\n,"}, {}]}, {}, {"x": [[], [{}]]}, {"smiles": "\\\\\" "}]


def test_packed_file_larger_than_its_pieces(spark, tmp_path):
    # 40,000 made-up trees of 100 bytes are several pieces.
    path = tmp_path / "routes.json.gz"
    with gzip.open(path, "wt") as file:
        json.dump([{"type": "mol", "smiles": "C" * 60, "n": i} for i in range(40_000)], file)
    rows = read_routes(spark, f"file://{path}").selectExpr("count(*)", "max(route_rank)", "count(distinct tree_json)")
    assert tuple(rows.first()) == (40_000, 39_999, 40_000)

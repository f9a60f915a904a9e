"""User importers that see filters, and a provenance index that grows batch by batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from retroforge.operators.curation import provenance_index
from retroforge.operators.profiles import with_reaction_hash
from retroforge.sources import provenance
from retroforge.sources.importers import RowImporter
from retroforge.sources.imports import custom_source, reaction_rows


class Notebooks(RowImporter):
    """Made-up notebook entries; the last column tells which sources the importer was asked for."""

    columns = "id string, source string, date date, rsmi string, classification string, asked string"

    def parts(self):
        return ["eln", "journal"]

    def rows(self, part, wanted):
        if part in wanted.get("source", (part,)):
            for i in range(3):
                yield f"{part}{i}", part, None, "C>>C", None, ",".join(wanted.get("source", ()))


def test_a_filter_reaches_the_importer(spark):
    spark.dataSource.register(Notebooks)
    read = spark.read.format("Notebooks").load
    assert {r.asked for r in read().collect()} == {""}
    assert {(r.source, r.asked) for r in read().filter("source = 'eln'").collect()} == {("eln", "eln")}
    both = read().filter("source IN ('eln', 'other')").collect()
    assert {(r.source, r.asked) for r in both} == {("eln", "eln,other")}
    imported = custom_source(lambda: read()).filter("source = 'journal'")
    assert sorted(r.id for r in imported.collect()) == ["journal0", "journal1", "journal2"]
    assert imported.columns == ["id", "source", "date", "rsmi", "classification", "document_id"]


def test_batches_rewrite_only_the_ranges_they_touch(spark, sf_tiny, tmp_path):
    path = str(tmp_path / "index")
    rows = with_reaction_hash(reaction_rows(spark, sf_tiny)).select("reaction_hash", "loaded_at", "id").cache()
    last = rows.orderBy(F.desc("id")).limit(3)
    first = rows.join(last.select("id"), "id", "left_anti")
    provenance.add_batch(first, path, ranges=16)
    provenance.add_batch(last, path, ranges=16)
    provenance.add_batch(last, path, ranges=16)  # a batch that comes again changes nothing
    touched = {r.n for r in last.select(F.pmod(F.xxhash64("reaction_hash"), F.lit(16)).alias("n")).collect()}
    assert {name for name in os.listdir(f"{path}/version=1") if "=" in name} == {f"range={n}" for n in touched}
    assert len(touched) < 16
    index, full = provenance.read_index(spark, path), provenance_index(rows)
    assert index.exceptAll(full).isEmpty() and index.count() == full.count()

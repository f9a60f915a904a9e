"""Write everything that a model training needs from one corpus into a new folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from retroforge.operators import curation, model, splits, templates
from retroforge.plans import pipelines
from retroforge.session import cut_lineage
from retroforge.sources import imports
from retroforge.sources.tables import read_table, write_json_records


def publish_corpus(spark: SparkSession, data_dir: str, out: str) -> None:
    """Tables of ``data_dir`` to ``out``, each part in a folder of its own.

    ``imported`` and ``import_report``; ``library`` (kept and discarded templates),
    ``rejection_report`` and ``ring_library``; ``provenance``, ``catalog`` and
    ``unique_templates``; ``splits`` (library, features and labels row by row) and
    ``sequences``.  A folder that exists already is an error.
    """
    def path(name: str) -> str:
        return os.path.join(out, name)

    raw, runs = read_table(spark, data_dir, "raw_reactions"), read_table(spark, data_dir, "template_runs")
    imports.write_imported(imports.import_reactions(raw), path("imported"))
    write_json_records(imports.cutoff_report(raw), path("import_report"))

    templates.write_libraries(templates.select_templates(runs, raw), path("library"))
    write_json_records(templates.quality_report(runs, raw), path("rejection_report"))
    templates.ring_library_job(spark, data_dir).write.parquet(path("ring_library"))

    library = templates.library_rows(runs)
    curation.write_provenance(curation.provenance_index_job(spark, data_dir), path("provenance"))
    templates.write_catalog(templates.template_catalog(library, raw), path("catalog"))
    templates.write_unique_templates(templates.unique_templates(library, raw), path("unique_templates"))

    table = cut_lineage(model.training_table(runs, raw))
    splits.write_splits(table.select("rxn_id", "template_hash", "split"), table.select("rxn_id", "features"),
                        splits.one_hot_labels(library).select("rxn_id", "width", "index"), path("splits"))
    pipelines.write_sequence_dataset(pipelines.build_sequence_dataset_job(spark, data_dir), path("sequences"))

"""A user's own importer as a Spark data source that knows which rows are asked for.

Subclass ``RowImporter`` and register it::

    class Notebooks(RowImporter):
        columns = "id string, source string, rsmi string"

        def parts(self):
            return list_of_notebook_folders()

        def rows(self, part, wanted):
            ...  # tuples; ``wanted`` may say {"source": ("eln",)}

    spark.dataSource.register(Notebooks)
    rows = spark.read.format("Notebooks").load()

Each part is read by one task.  Filters that compare a column with constants reach the
importer before it reads anything.  Spark applies them again, so an importer may ignore them.
The session needs ``spark.sql.python.filterPushdown.enabled``, which ``build_session`` sets.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition


class RowImporter(DataSource):
    """Base class of importers; the format is named for the class."""

    #: Columns of the rows, as a schema text.
    columns: str

    @classmethod
    def name(cls) -> str:
        return cls.__name__

    def schema(self) -> str:
        return self.columns

    def reader(self, schema) -> ImportReader:
        return ImportReader(self)

    @abstractmethod
    def parts(self) -> Sequence:
        """What the tasks read, one part each."""

    @abstractmethod
    def rows(self, part, wanted: dict[str, tuple]) -> Iterator[tuple]:
        """Rows of a part.  Rows whose column is not among its ``wanted`` values are not needed."""


class ImportReader(DataSourceReader):
    def __init__(self, importer: RowImporter) -> None:
        self.importer = importer
        self.wanted: dict[str, tuple] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            if isinstance(condition, (EqualTo, In)) and len(condition.attribute) == 1:
                column = condition.attribute[0]
                values = condition.value if isinstance(condition, In) else (condition.value,)
                self.wanted[column] = tuple(v for v in values if v in self.wanted.get(column, values))
        return filters

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(part) for part in self.importer.parts()]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return self.importer.rows(partition.value, self.wanted)

"""Loading the ledger and reducing document extracts to current versions.

The six document tables hold one row per stored *version* of a document;
rows equal in ``doc_id`` and ``modified`` are exact copies. Every exposure
figure is computed over *current* versions: the row with the latest
``modified`` of each ``doc_id``.

Current versions are picked with ``row_number() = 1`` over a window
partitioned by ``doc_id``. Spark plans this as a shuffle on ``doc_id`` with a
map-side ``WindowGroupLimit`` that drops older versions before the shuffle,
which is the partial-aggregation shape we want at scale: ``doc_id`` has very
high cardinality, so the shuffle is balanced even when one party owns a large
share of the documents.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradecredit.sources import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one ledger table with its declared schema.

    A column whose stored type does not match the declared one makes the scan
    fail rather than being reinterpreted.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def latest_versions(df: DataFrame, keys: tuple[str, ...] = ("doc_id",), order: str = "modified") -> DataFrame:
    """Keep one row per key: the one with the greatest ``order`` value.

    Ties on (key, order) are exact copies in the extracts, so any of them
    serves.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")


def versions_at(df: DataFrame, at: datetime | Column, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Current versions as the ledger stood at instant ``at``.

    Versions saved after ``at`` are ignored; documents first saved after it are
    absent.
    """
    at_col = at if isinstance(at, Column) else F.lit(at)
    return latest_versions(df.filter(F.col("modified") <= at_col), keys)


@dataclass
class Ledger:
    """The ledger tables as DataFrames.

    ``tables`` maps a table name (see :mod:`tradecredit.sources.schemas`) to
    its raw DataFrame. Document tables are stored as version extracts;
    :meth:`current` returns one row per document. The current view of each
    table is built once per ``Ledger`` and reused, so a plan that reads it
    several times shows one subtree that Spark can reuse.
    """

    tables: dict[str, DataFrame]
    _current: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, names: tuple[str, ...] | None = None) -> "Ledger":
        names = names or tuple(schemas.TABLES)
        return cls({n: read_table(spark, folder, n) for n in names})

    def raw(self, name: str) -> DataFrame:
        return self.tables[name]

    def current(self, name: str) -> DataFrame:
        """One row per document: its latest stored version."""
        if name not in self._current:
            df = self.tables[name]
            if name in schemas.DOCUMENT_TABLES:
                df = latest_versions(df)
            self._current[name] = df
        return self._current[name]

    def at(self, instant: datetime) -> "Ledger":
        """A ledger whose document tables are reduced to versions at ``instant``.

        Party masters, roles and settings are kept as stored now.
        """
        tables = dict(self.tables)
        out = Ledger(tables)
        for name in schemas.DOCUMENT_TABLES:
            if name in self.tables:
                out._current[name] = versions_at(self.tables[name], instant)
        return out

    @property
    def customers(self) -> DataFrame:
        return self.tables["customers"]

    @property
    def suppliers(self) -> DataFrame:
        return self.tables["suppliers"]

    @property
    def submissions(self) -> DataFrame:
        """One row per submission event; redelivered copies are dropped."""
        if "submissions" not in self._current:
            self._current["submissions"] = self.tables["submissions"].dropDuplicates(["event_id"])
        return self._current["submissions"]

"""Every stored document version with the time it was valid, as a table that is cheap to read at one instant.

Rows lie in partitions by the month in which they stopped being valid
(``current`` if they have not). A reader of one instant opens only the
partitions that end later, so versions long out of date are never read. A new
batch rewrites only the months since its earliest version, into a folder of its own;
older months stay where they are. The newest ``index`` lists each
month's folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradecredit.functions import expressions as X
from tradecredit.plans.tables import MERGE_CUTOFF, VERSION_COLUMNS, ledger_versions, new_run, newest_run, output_dir
from tradecredit.sources import schemas
from tradecredit.sources.ledger import Ledger

# After every month in text order.
CURRENT = "current"
HISTORY = "doc_table string, doc_id string, valid_from timestamp, valid_to timestamp, docstatus int, party_id string, company string, amount decimal(18,4)"


def month(instant: Column) -> Column:
    return F.date_format(X.utc_date(instant), "yyyy-MM")


def _parts(spark: SparkSession, out: str, since: str | None) -> dict[str, str]:
    """The folder of each month from ``since`` on; one entry for each month of the ledger's life."""
    parts = newest_run(spark, out, "index")
    return {r.ended: r.path for r in (parts if since is None else parts.filter(F.col("ended") >= since)).collect()}


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(HISTORY).parquet(*paths) if paths else spark.createDataFrame([], HISTORY)


def read_history(spark: SparkSession, out: str) -> DataFrame:
    """All versions with their validity."""
    return _read(spark, list(_parts(spark, out, None).values()))


def ledger_at(spark: SparkSession, out: str, instant: datetime) -> DataFrame:
    """The documents as they stood at ``instant``, as :func:`tradecredit.plans.tables.ledger_as_of_time` gives them."""
    at = F.lit(instant)
    since = spark.range(1).select(month(at)).first()[0]
    valid = _read(spark, list(_parts(spark, out, since).values()))
    valid = valid.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return valid.withColumnRenamed("valid_from", "modified").select(*VERSION_COLUMNS)


def add_versions(spark: SparkSession, out: str, batch: DataFrame, first: bool = False) -> None:
    """Add document versions to the history in ``out``; ``first`` starts a new one.

    A late version ends the one it falls into. Versions already there change
    nothing. What ended before the batch's earliest version can't be touched by
    it, so those months are not read.
    """
    start = batch.agg(month(F.min("modified"))).first()[0]
    if start is None and not first:
        return
    parts = {} if first else _parts(spark, out, None)
    later = [path for ended, path in parts.items() if ended >= start]
    known = _read(spark, later).withColumnRenamed("valid_from", "modified").select(*VERSION_COLUMNS)
    versions = known.unionByName(batch.select(*VERSION_COLUMNS)).dropDuplicates(["doc_table", "doc_id", "modified"])
    until = F.lead("modified").over(Window.partitionBy("doc_table", "doc_id").orderBy("modified"))
    rows = versions.withColumn("valid_to", until).withColumnRenamed("modified", "valid_from").select(*[c.split()[0] for c in HISTORY.split(", ")])
    run = new_run(out)
    ended = F.coalesce(month(F.col("valid_to")), F.lit(CURRENT)).alias("ended")
    rows.select("*", ended).write.partitionBy("ended").parquet(f"{run}/versions")
    written = [r.ended for r in _read(spark, [f"{run}/versions"]).select(ended).distinct().collect()]
    kept = [(ended, path) for ended, path in parts.items() if ended < start]
    index = kept + [(ended, f"{run}/versions/ended={ended}") for ended in written]
    spark.createDataFrame(index, "ended string, path string").coalesce(1).write.parquet(f"{run}/index")


def ledger_history(spark: SparkSession, folder: str, cutoff: datetime = MERGE_CUTOFF, out: str | None = None) -> DataFrame:
    """Build the history from the versions before ``cutoff``, add the later ones as a batch, and return it."""
    out = out or new_run(output_dir(spark, "ledger_history", folder))
    versions = ledger_versions(Ledger.load(spark, folder, schemas.DOCUMENT_TABLES))
    add_versions(spark, out, versions.filter(F.col("modified") < F.lit(cutoff)), first=True)
    add_versions(spark, out, versions.filter(F.col("modified") >= F.lit(cutoff)))
    return read_history(spark, out)

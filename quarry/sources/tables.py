"""Table and file readers and writers used at the edges of the jobs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import Workspace, stored


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """One raw input table, stored as ``<data_dir>/<name>.parquet``."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


SPREAD = 8            # tasks for each partition that is rewritten, so that few tasks get several of them
OLD_VERSIONS = 2      # of a table that stay readable beside the current one
INPUTS = "quarry.inputs"  # table property: what the table was derived from
_versions: dict[str, list[str]] = defaultdict(list)  # folders that this process wrote, by table


def input_state(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A fingerprint of raw tables: it changes when one of their files is added, removed or rewritten.

    Only names, sizes and times of files are read, never their contents.
    """
    folder = data_dir.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [f"{folder}/{name}.parquet" for name in names])
    count, low, high = files.select(F.xxhash64("path", "length", "modificationTime").alias("h")).agg(
        F.count("h"), F.sum(F.shiftright("h", 32)), F.sum(F.col("h").bitwiseAND(0xFFFFFFFF))).first()
    return f"{','.join(names)}:{count}:{low}:{high}"


def current_table(ws: Workspace, name: str, inputs: str) -> DataFrame | None:
    """The stored table if it was derived from raw tables in just this state, else None."""
    table = ws.table(name)
    if not ws.spark.catalog.tableExists(table):
        return None
    found = {r["key"]: r["value"] for r in ws.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return ws.spark.table(table) if found.get(INPUTS) == inputs else None


def merge_partitions(ws: Workspace, name: str, changes: DataFrame, partition: str,
                     merge: Callable[[DataFrame, DataFrame], DataFrame], files: int = 1) -> DataFrame:
    """Apply ``changes`` to a stored table, rewriting only the partitions that they name.

    ``merge(rows, changes)`` gives the new rows of these partitions from their current ones;
    it must give the same rows if the changes are applied again, so that a run that was
    stopped halfway can be repeated. Each partition is written as ``files`` files. The
    table is changed in place: DataFrames read from it before must be read again.
    """
    table = ws.spark.table(ws.table(name))
    touched = [row[0] for row in changes.select(partition).distinct().collect()]
    rows = merge(table.where(F.col(partition).isin(touched)), changes).select(*table.columns)
    spread = F.pmod(F.xxhash64(*[c for c in table.columns if c != partition]), F.lit(files))
    location = ws.spark.sql(f"DESCRIBE TABLE EXTENDED {ws.table(name)}").where("col_name = 'Location'").first()["data_type"]
    tasks = SPREAD * files * max(len(touched), 1)
    (rows.repartition(tasks, partition, spread).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(location))
    ws.spark.catalog.recoverPartitions(ws.table(name))
    ws.spark.catalog.refreshTable(ws.table(name))
    return ws.spark.table(ws.table(name))


def _remove_old_versions(ws: Workspace, name: str) -> None:
    made = _versions[ws.table_path(name)]
    while len(made) > OLD_VERSIONS + 1:
        path = ws.spark._jvm.org.apache.hadoop.fs.Path(made.pop(0))
        path.getFileSystem(ws.spark._jsc.hadoopConfiguration()).delete(path, True)


def replace_table(ws: Workspace, df: DataFrame, name: str, partition_by: Iterable[str] | None = None,
                  sort_within: Iterable[str] | None = None, inputs: str | None = None) -> DataFrame:
    """Create or replace a catalog table with ``df`` and return the stored table.

    Each version is written to a new folder under the workspace and the catalog
    entry is pointed at it, so readers of the previous version (including lazy
    DataFrames built on it) are never overwritten under their feet. Of the versions
    that this process wrote, the last ``OLD_VERSIONS`` stay and older ones are removed;
    folders of earlier processes are left to whoever cleans the workspace.
    ``sort_within`` orders rows inside each file so that min/max statistics
    prune row groups on that key. ``inputs`` records the ``input_state`` of the raw tables
    behind ``df``, for ``current_table``.
    """
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    path = ws.fresh_path("tables", name)
    writer = out.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(ws.table(name))
    if inputs:
        ws.spark.sql(f"ALTER TABLE {ws.table(name)} SET TBLPROPERTIES ('{INPUTS}' = '{inputs}')")
    _versions[ws.table_path(name)].append(path)
    _remove_old_versions(ws, name)
    return ws.spark.table(ws.table(name))


def overwrite_rows(ws: Workspace, df: DataFrame, name: str) -> DataFrame:
    """Truncate a table and insert ``df`` by position, keeping the table's schema.

    Creates the table from ``df`` when it does not exist yet.
    """
    if not ws.spark.catalog.tableExists(ws.table(name)):
        return replace_table(ws, df, name)
    df.write.insertInto(ws.table(name), overwrite=True)
    return ws.spark.table(ws.table(name))


def write_new_parquet(df: DataFrame, path: str) -> None:
    """Write a Parquet folder; an existing target is an error and stays unchanged."""
    df.write.mode("errorifexists").parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet folder, whatever their schema."""
    df.write.mode("append").parquet(path)


def read_merged_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder under the union of its files' schemas, null-filled."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def write_single_text(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Write a small result as exactly one text file, its columns joined by ``sep``.

    Only for results whose size is bounded (a report, a top-k list): the rows pass
    through one task.
    """
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns]).alias("value")
    df.select(line).coalesce(1).write.mode("errorifexists").text(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON-lines export, one object per row."""
    df.write.mode("errorifexists").json(path)


def copy_table(ws: Workspace, source: str, target: str) -> DataFrame:
    """Copy every row of a catalog table, map columns intact, into a new table."""
    return replace_table(ws, ws.spark.table(ws.table(source)), target)



def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = False) -> DataFrame:
    """Delimited text with a declared schema; quote-aware, malformed lines dropped."""
    return (spark.read.schema(schema).option("sep", sep).option("header", header)
            .option("mode", "DROPMALFORMED").csv(path))



def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred only when none is given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.json(path)

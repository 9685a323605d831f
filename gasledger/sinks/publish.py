"""Writing results: guarded appends and versioned snapshots published as a unit.

Plain Parquet tables cannot be updated in place, so a job that rewrites tables
writes a new version folder holding every table it changes and then writes a
commit marker. Readers take the newest version that has the marker, so a run
that dies half-way is never seen, and a rerun with the same version id
overwrites its own partial output.

Paths may be local or on any Hadoop-compatible file system; existence checks
and listings go through the session's Hadoop configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def append_new(spark: SparkSession, df: DataFrame, path: str, key: list[str],
               partition_by: list[str] | None = None) -> DataFrame:
    """Append the rows of ``df`` whose key is not yet in the table at ``path``.

    Returns the rows that were appended. Running the same input twice appends
    nothing the second time; the anti join reads only the key columns. Rows are
    found by the table's files, so this also holds after a write that failed
    half-way and where success markers are switched off.
    """
    new = df
    if any(name[0] not in "_." for name in list_children(spark, path)):
        existing = spark.read.schema(df.schema).parquet(path).select(*key)
        new = df.join(existing, key, "left_anti")
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return new


def publish_version(spark: SparkSession, root: str, version: int,
                    tables: dict[str, DataFrame]) -> str:
    """Write every table of one version, then mark the version published."""
    vdir = f"{root.rstrip('/')}/v={version:012d}"
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{vdir}/{name}")
    spark.createDataFrame([(version,)], "version long").coalesce(1).write.mode(
        "overwrite").json(f"{vdir}/{MARKER}")
    return vdir


def published_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_children(spark, root):
        if name.startswith("v=") and path_exists(spark, f"{root}/{name}/{MARKER}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def read_published(spark: SparkSession, root: str, table: str,
                   before: int | None = None) -> DataFrame | None:
    """The named table of the newest published version (below ``before``)."""
    versions = [v for v in published_versions(spark, root) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/v={versions[-1]:012d}/{table}")


def read_added(spark: SparkSession, root: str, table: str, schema: StructType | str) -> DataFrame:
    """The rows of all published versions of a table to which each version adds."""
    folders = [f"{root.rstrip('/')}/v={v:012d}/{table}" for v in published_versions(spark, root)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

"""Warehouse layout and table DDL.

One warehouse root (any Hadoop URI: ``s3a://``, ``abfss://``, ``hdfs://`` or
a shared local folder) holds every table, quarantine and checkpoint of a
landing deployment. Paths are derived from it so that each streaming query
gets its own sibling checkpoint folder, never one nested in another's.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from cartflow.schemas import PARTITION_COLUMNS, ddl, quote

WAREHOUSE_CONF = "spark.cartflow.warehouse"
MOVING_THREADS = 16


class WarehouseUnset(ValueError):
    """Raised when a job that writes is started without a warehouse root."""


class SharedFolderUnset(ValueError):
    """Raised on a cluster whose session names no shared folder."""


@dataclass(frozen=True)
class Warehouse:
    """Locations under one root."""

    root: str
    namespace: str = "shop"

    def table_path(self, name: str) -> str:
        return f"{self.root}/{self.namespace}/{name}"

    def quarantine_path(self, name: str) -> str:
        return f"{self.root}/{self.namespace}/{name}_quarantine"

    def checkpoint_path(self, query_name: str) -> str:
        return f"{self.root}/_checkpoints/{query_name}"

    def topic_path(self, name: str) -> str:
        return f"{self.root}/topics/{name}"


def warehouse_from_conf(spark: SparkSession, root: str | None = None, namespace: str = "shop") -> Warehouse:
    """The warehouse named by ``root`` or the ``spark.cartflow.warehouse`` setting.

    Fails before anything starts when neither is set.
    """
    root = root or spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        raise WarehouseUnset(f"set {WAREHOUSE_CONF} (or pass root=) to the warehouse root")
    return Warehouse(root.rstrip("/"), namespace)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    It is the folder named by ``spark.checkpoint.dir``. When a local session has
    none, a fresh local folder is made and set as the checkpoint folder. On a
    cluster that would scatter the files over the machines' own disks, so there
    the setting is required.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        if not re.match(r"local(\[[^\]]*\])?$", spark.sparkContext.master):
            raise SharedFolderUnset("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        folder = tempfile.mkdtemp(prefix="cartflow-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir() or folder
    return folder.rstrip("/")


def run_warehouse(spark: SparkSession, job: str) -> Warehouse:
    """A fresh warehouse for one run of ``job`` inside the shared folder."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or shared_folder(spark)
    return Warehouse(f"{root.rstrip('/')}/runs/{job}-{uuid.uuid4().hex[:12]}")


def ensure_namespace(spark: SparkSession, name: str) -> None:
    """Create the database if it does not exist yet."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}")


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    partition_by: tuple[str, ...] = PARTITION_COLUMNS,
    fmt: str = "parquet",
) -> None:
    """Create the table at ``location`` if absent, partitioned by ``partition_by``.

    ``name`` may be qualified (``db.table``). Parquet is what runs here;
    ``iceberg`` or ``delta`` work the same once their packages are installed
    (untested).
    """
    parts = ", ".join(quote(c) for c in partition_by)
    where = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING {fmt} "
        f"PARTITIONED BY ({parts}) LOCATION '{where}'"
    )


def table_schema(spark: SparkSession, name: str) -> T.StructType:
    """The table's current schema in its declared column order."""
    return spark.table(name).schema


def add_columns(spark: SparkSession, name: str, columns: T.StructType) -> list[str]:
    """Widen a table by adding the columns it lacks; never drops, renames or retypes.

    Names are compared case-insensitively, as the catalog does. Returns the
    names added; running it again adds nothing.
    """
    have = {f.name.lower() for f in spark.table(name).schema.fields}
    new = [f for f in columns.fields if f.name.lower() not in have]
    if new:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({ddl(T.StructType(new))})")
    return [f.name for f in new]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have the file system remove ``path``, which this run made, when the application ends."""
    fs, jpath = _fs(spark, path)
    fs.deleteOnExit(jpath)


def remove_own(spark: SparkSession, path: str | None) -> None:
    """Remove a folder that this run made; ``None`` is ignored."""
    if path is not None:
        fs, jpath = _fs(spark, path)
        fs.delete(jpath, True)


def rename_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give the folder ``source`` the name ``target``, in one step where the file system can."""
    fs, jpath = _fs(spark, source)
    new = spark._jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(new.getParent())
    if not fs.rename(jpath, new):
        raise OSError(f"could not rename {source} to {target}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files of folder ``source`` into folder ``target``, each in one step.

    Called again after a stop, it moves those that are left.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs, folder = _fs(spark, source)
    fs.mkdirs(path(target))
    for found in fs.listStatus(folder):
        name = found.getPath().getName()
        if not name.startswith(("_", ".")) and not fs.rename(found.getPath(), path(f"{target}/{name}")):
            raise OSError(f"could not move {name} from {source} to {target}")


def move_tree(spark: SparkSession, source: str, target: str) -> None:
    """Move all data files below folder ``source`` into the same subfolders of ``target``, each in one step.

    Called again after a stop, it moves those that are left. Folders are listed one level at a time: a recursive
    listing asks for the permissions of each file, for which the local file system starts a process every time.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs, _ = _fs(spark, source)

    def move_level(below: str) -> list[str]:
        """Move the files right in the subfolder ``below``; returns the folders in it."""
        folders, files = [], []
        for found in fs.listStatus(path(source + below)):
            name = found.getPath().getName()
            if not name.startswith(("_", ".")):
                (folders if found.isDirectory() else files).append(name)
        if files:
            fs.mkdirs(path(target + below))
        for name in files:
            if not fs.rename(path(path(source + below), name), path(path(target + below), name)):
                raise OSError(f"could not move {name} from {source}{below} to {target}{below}")
        return [f"{below}/{name}" for name in folders]

    # Each step waits for the file system, so folders are dealt over threads.
    with ThreadPoolExecutor(MOVING_THREADS) as pool:
        level = [""]
        while level:
            level = [folder for folders in pool.map(move_level, level) for folder in folders]


def has_commits(spark: SparkSession, path: str) -> bool:
    """Whether a streaming file sink at ``path`` has committed any batch."""
    fs, jpath = _fs(spark, f"{path.rstrip('/')}/_spark_metadata")
    if not fs.exists(jpath):
        return False
    return any(not st.getPath().getName().startswith(".") for st in fs.listStatus(jpath))


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether the folder at ``path`` holds data files or partitions."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(jpath))

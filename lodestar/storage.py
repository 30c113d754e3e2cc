"""Storing intermediate results on shared storage, so that later steps reuse them."""

from __future__ import annotations

import uuid
from typing import NamedTuple
from urllib.parse import unquote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    This is the session's checkpoint folder (``spark.checkpoint.dir``) or,
    where none is set, a folder beside the session's tables under
    ``spark.sql.warehouse.dir``. Both are visible to the driver and to every
    executor.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate"
    return folder.rstrip("/")


class Stored(NamedTuple):
    """An intermediate table and the folder it was written to."""

    rows: DataFrame
    location: str

    def drop(self) -> None:
        """Delete the files; only for tables that nothing will read again."""
        context = self.rows.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.location)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def store(df: DataFrame) -> Stored:
    """Write ``df`` as a Parquet table in a new scratch folder and read it back.

    A lost executor then never forces the upstream shuffles to run again,
    and later scans split the table across tasks. Every call writes anew, so
    a later run never sees the rows of an earlier one.
    """
    spark = df.sparkSession
    location = f"{scratch_root(spark)}/lodestar-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    return Stored(spark.read.schema(df.schema).parquet(location), location)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage; see :func:`store`."""
    return store(df).rows


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a Hadoop path or URI, for single files written inside tasks.

    Paths without a scheme are local or mounted.
    """
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), unquote("/" + rest.lstrip("/"))
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)

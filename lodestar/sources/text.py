"""Text sources: folders of UTF-8 files read as one row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path``: one ``line`` column.

    LF, CR and CRLF each end a line; the terminator is dropped and nothing
    else is trimmed or normalized. Empty lines are kept. Sub-folders are read
    too and never turned into partition columns, so a folder laid out as
    ``key=value`` still yields only ``line``. Large files are split across
    tasks by Spark's line reader.
    """
    return spark.read.text(path, recursiveFileLookup=True).select(F.col("value").alias("line"))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: ``file_name`` relative to ``path`` and ``body``.

    Each file is one task and must fit in memory as one string, as with any
    whole-file format such as a multi-line JSON document. Files whose names
    begin with ``_`` or ``.`` are markers and unfinished writes by Spark's
    convention, and no Spark reader returns them; rename such files first.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(relative_file_name(path).alias("file_name"), F.col("value").alias("body"))


def relative_file_name(folder: str) -> Column:
    """The path of the row's input file relative to ``folder``, however the folder is spelled.

    Spark reports each file as a percent-encoded URI. Both it and the folder,
    which may be relative or hold any characters, are brought to the plain
    absolute path before they are compared.
    """
    context = SparkSession.active().sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(context._jsc.hadoopConfiguration())
    start = store.makeQualified(path).toUri().getPath().rstrip("/") + "/"
    located = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    plain = F.regexp_replace(located, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.when(plain.startswith(start), F.substring(plain, len(start) + 1, 1 << 30)).otherwise(plain)

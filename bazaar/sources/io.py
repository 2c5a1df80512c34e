"""Reading sources and seeds, and writing tables, views and CSV exports.

Tables are never updated in place. Each write goes to a folder that does not
exist yet and fails if it does, so a reader only ever sees complete tables
(Parquet writes leave a ``_SUCCESS`` marker last). Jobs that rebuild a table
write a new version folder; nothing here deletes data.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar import schemas
from bazaar.session import workspace_dir


def table_path(location: str, name: str) -> str:
    """Path of the landed table ``name`` below ``location``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def source_scan(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a landed source, seed or feed by name with its declared schema.

    The explicit schema skips inference and lets Parquet prune columns and
    push filters into the scan.
    """
    schema = schemas.ALL_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(location, name))


def seed_load(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a CSV seed with a header into declared types.

    FAILFAST makes a row that does not parse fail the load rather than be
    dropped or turned into NULLs. The reader only parses columns that are asked
    for, so the typed table is written with all of them and read back. Decimals with more places than the type
    holds are rounded half up by the CSV reader.
    """
    seed = spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").option("enforceSchema", False).csv(path)
    return materialize_table(seed, new_run_dir(spark, "seeds"))


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a temporary view without storing it."""
    df.createOrReplaceTempView(name)
    return df


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Store a DataFrame as Parquet at a new path and return the stored table.

    The write fails if the path already holds data, so a rebuild goes to a new
    version folder instead of overwriting one that readers may be using.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# Options that make a CSV export read back to the same rows: RFC 4180 quoting
# (a quote inside a value is doubled), NULL as an empty unquoted field and the
# empty string as "", values with line breaks quoted and read in multi-line
# mode, timestamps to the microsecond.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "quoteAll": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_export(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header row and no index column.

    Each task writes its own file, so the export scales with the data; the
    folder as a whole is the table.
    """
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


# The CSV reader turns a quoted empty field into its emptyValue and only then
# compares with nullValue, so with both empty it cannot tell "" from NULL.
# Reading quoted empty fields as this marker and mapping it back to "" keeps
# the two apart; a stored value equal to the marker itself would read as "".
EMPTY_MARKER = "\ue000empty\ue001"


def csv_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`csv_export` back with a schema."""
    raw = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("emptyValue", EMPTY_MARKER)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


# ---------------------------------------------------------------- workspace


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern, sorted."""
    fs, hpath = _hadoop_fs(spark, pattern)
    return sorted(status.getPath().toString() for status in (fs.globStatus(hpath) or []))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Parquet or CSV write to ``path`` finished."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Record a finished step in a small file, which appears with its text or not at all.

    The text is written under another name and renamed, so a stop in between
    leaves no marker. An existing marker is never replaced.
    """
    unfinished = f"{path}.{uuid.uuid4().hex}.tmp"
    fs, hpath = _hadoop_fs(spark, unfinished)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if path_exists(spark, path) or not fs.rename(hpath, _hadoop_fs(spark, path)[1]):
        raise FileExistsError(path)


def input_fingerprint(spark: SparkSession, paths: list[str], extra: str = "") -> str:
    """A short hash of the input files' names, sizes and modification times.

    Jobs that resume after a stop keep their progress under a folder named by
    this hash, so new input data starts a new run instead of reusing old work.
    """
    parts = [extra]
    for path in sorted(paths):
        fs, hpath = _hadoop_fs(spark, path)
        if not fs.exists(hpath):
            parts.append(f"{path}:missing")
            continue
        for status in fs.listStatus(hpath):
            parts.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()[:16]


def new_run_dir(spark: SparkSession, area: str) -> str:
    """A fresh folder for one run of a job that rebuilds its tables in full."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{workspace_dir(spark)}/bazaar/{area}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def resumable_run_dir(spark: SparkSession, area: str, inputs: list[str], params: str = "") -> str:
    """A folder that a rerun over the same input finds again, to resume from."""
    return f"{workspace_dir(spark)}/bazaar/{area}/input-{input_fingerprint(spark, inputs, params)}"


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Text of a marker file, or None if it does not exist."""
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()

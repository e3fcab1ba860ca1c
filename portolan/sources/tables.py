"""Reading input tables and writing the pipeline's own tables.

Inputs are Parquet tables named ``<root>/<name>.parquet``. Pipeline tables
(bronze, silver, gold, docs, ml) are written whole, replacing data and schema,
to ``<warehouse>/<layer>/<table>``; a table is never overwritten by a plan
that reads it, so each write goes to a fresh version folder and a small
pointer file names the current one.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from portolan.session import prepare, state_path


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the folder ``root``."""
    prepare(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def folder_version(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of all files in a folder as one hash."""
    fs, jpath = _hadoop_fs(spark, path)
    listing, files = fs.listFiles(jpath, True), []
    while listing.hasNext():
        file = listing.next()
        files.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or pointer file atomically (write, then rename)."""
    fs, jpath = _hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    hadoop = jvm.org.apache.hadoop.fs
    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.makeQualified(jpath).toUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(
        fs.makeQualified(tmp), fs.makeQualified(jpath), replace)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


class Warehouse:
    """The layered tables of one pipeline, kept under one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def _pointer(self, name: str) -> str:
        layer, table = name.split(".", 1)
        return f"{self.root}/{layer}/{table}/_CURRENT"

    def write(self, df: DataFrame, name: str) -> str:
        """Replace table ``name`` (``layer.table``) with ``df``, schema included."""
        layer, table = name.split(".", 1)
        version = f"{self.root}/{layer}/{table}/v-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").format(self.fmt).save(version)
        write_text_file(self.spark, self._pointer(name), version)
        return version

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the written table."""
        self.write(df, name)
        return self.read(name)

    def exists(self, name: str) -> bool:
        return read_text_file(self.spark, self._pointer(name)) is not None

    def read(self, name: str) -> DataFrame:
        version = read_text_file(self.spark, self._pointer(name))
        if version is None:
            raise FileNotFoundError(f"table {name} has not been written under {self.root}")
        return self.spark.read.format(self.fmt).load(version.strip())


def pipeline_tables(spark: SparkSession, root: str) -> Warehouse:
    """The tables that the single jobs over the inputs in ``root`` write."""
    return Warehouse(spark, state_path(spark, "tables", root))


def land_jsonl(records: DataFrame, wh: Warehouse, name: str) -> DataFrame:
    """Land JSON texts as JSON Lines, replacing the previous landing, and read them back (column ``value``)."""
    return Warehouse(wh.spark, wh.root, "text").replace(records, name)

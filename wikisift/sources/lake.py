"""The master lake: one folder per table and tier.

Layout: <root>/<tier>/history and <root>/<tier>/pagelinks, tier 'full' or
'test', or both tables in the folder <root>/<tier> itself, told apart by file
names that start with 'revisions.' and 'pagelinks.'. Tables are Parquet by default (columnar, with predicate pushdown
and column pruning for the repeated expert queries) or Avro under the
fixed Avro schemas. Writes never overwrite: a table is written to a staging
folder by Spark's commit protocol and renamed into place only once
complete, so a reader sees either the previous state or the whole new one,
and a stopped job leaves no half-written table behind.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from wikisift.config import fresh_path
from wikisift.schemas import HISTORY, HISTORY_AVRO, PAGELINKS, PAGELINKS_AVRO, same_shape

TIERS = ("full", "test")
AVRO_FORMAT = "avro"
# The Avro source ships with Spark; this class name reaches it when the
# short name is not registered on the classpath.
AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"
DEFAULT_RECORDS_PER_FILE = 100_000
# The tables of a shared tier folder by the start of their file names.
SHARED_TABLES = {"revisions": (HISTORY, HISTORY_AVRO), "pagelinks": (PAGELINKS, PAGELINKS_AVRO)}


def check_tier(tier: str) -> str:
    if tier not in TIERS:
        raise ValueError(f"unknown tier {tier!r}; expected one of {TIERS}")
    return tier


def table_path(root: str, tier: str, table: str) -> str:
    return f"{root.rstrip('/')}/{check_tier(tier)}/{table}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc, jvm = _fs(spark, src)
    hdst = jvm.org.apache.hadoop.fs.Path(dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(hdst):
        raise FileExistsError(dst)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not move {src} to {dst}")


def claim(source: DataFrame, out: str, table: str, resume: bool) -> None:
    """Reserve <out>/<table> for rows of the files behind source, known by their
    names, sizes and times. A reserved table is an error, unless resume is set
    and the files are the same. Readers skip the mark, an empty file."""
    spark = source.sparkSession
    fs, folder, jvm = _fs(spark, out)
    files = []
    for name in sorted(source.inputFiles()):
        own, path, _ = _fs(spark, name)
        status = own.getFileStatus(path)
        files.append((name, status.getLen(), status.getModificationTime()))
    mark = f"_{table}-source-{hashlib.sha256(repr(files).encode()).hexdigest()[:16]}"
    found = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    marks = [name for name in found if name.startswith(f"_{table}-source-")]
    if marks and not resume or table in found and not marks:
        raise FileExistsError(f"{out}/{table} exists or was begun; resume goes on with an ingest of the same files")
    if marks and marks != [mark]:
        raise FileExistsError(f"{out}/{table} holds rows of other files")
    if not marks:
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{out}/{mark}")).close()


def _writer(df: DataFrame, fmt: str, avro_schema: str | None, records_per_file: int,
            partition_by: str | None = None):
    w = df.write.mode("errorifexists").option("maxRecordsPerFile", records_per_file)
    if partition_by:
        w = w.partitionBy(partition_by)
    if fmt == AVRO_FORMAT:
        return w.format(_avro_format(df.sparkSession)).option("avroSchema", avro_schema)
    return w.format(fmt)


def _avro_format(spark: SparkSession) -> str:
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroFileFormat")
    except Exception:  # the class is absent: let the short name report it
        return AVRO_FORMAT
    return AVRO_CLASS


def write_table(df: DataFrame, path: str, fmt: str = "parquet", avro_schema: str | None = None,
                records_per_file: int = DEFAULT_RECORDS_PER_FILE, partition_by: str | None = None) -> str:
    """Write df as a new table at path, at most records_per_file rows per
    file, optionally in one folder per value of partition_by. An existing
    path is an error. The data is committed into a staging folder beside the
    target and renamed into place at the end. Spark's readers skip the staging
    folder's name, so one that a stopped job leaves is never read as data."""
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"refusing to overwrite existing table {path}")
    staging = f"{path.rstrip('/').rpartition('/')[0]}/_staging-{uuid.uuid4().hex[:12]}"
    _writer(df, fmt, avro_schema, records_per_file, partition_by).save(staging)
    _rename(spark, staging, path)
    return path


def _shared_names(spark: SparkSession, folder: str) -> list[str]:
    fs, path, _ = _fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def write_shared(df: DataFrame, root: str, tier: str, table: str, fmt: str = "parquet",
                 records_per_file: int = DEFAULT_RECORDS_PER_FILE, resume: bool = False) -> None:
    """Write df as the files '<table>.*' of the folder <root>/<tier>, which both tables
    share: 'revisions' holds the history, 'pagelinks' the links.

    Spark first commits all files to a staging folder, from which they are moved one
    by one; a mark tells readers that the last one has arrived. With resume, a run
    that was stopped in between is finished from its own files, so no row is lost or
    stands there twice, and a complete table is left as it is. Without it, a table
    that exists or was begun is an error."""
    schema, avro_schema = SHARED_TABLES[table]
    df = df.select(*schema.names)
    if not same_shape(df.schema, schema):
        raise ValueError(f"{table} rows do not match the fixed schema: {df.schema.simpleString()}")
    spark, folder = df.sparkSession, f"{root.rstrip('/')}/{check_tier(tier)}"
    names = _shared_names(spark, folder)
    committed = [n for n in names if n.startswith(f"_{table}-staging-") and path_exists(spark, f"{folder}/{n}/_SUCCESS")]
    if not resume and (committed or any(n.startswith((f"{table}.", f"_{table}.complete")) for n in names)):
        raise FileExistsError(f"{folder} already holds {table} files")
    if f"_{table}.complete" in names:
        return
    staging = f"{folder}/{committed[0]}" if committed else f"{folder}/_{table}-staging-{uuid.uuid4().hex[:12]}"
    if not committed:
        _writer(df, fmt, avro_schema, records_per_file).save(staging)
    for name in _shared_names(spark, staging):
        if name.startswith("part-"):
            _rename(spark, f"{staging}/{name}", f"{folder}/{table}.{name}")
    _rename(spark, f"{staging}/_SUCCESS", f"{folder}/_{table}.complete")


def scan_shared(spark: SparkSession, root: str, tier: str, table: str, fmt: str = "parquet") -> DataFrame:
    """The table 'revisions' or 'pagelinks' of a tier's shared folder. One whose files
    have not all arrived is an error, never a partial result."""
    schema, avro_schema = SHARED_TABLES[table]
    folder = f"{root.rstrip('/')}/{check_tier(tier)}"
    if not path_exists(spark, f"{folder}/_{table}.complete"):
        raise FileNotFoundError(f"{folder} holds no complete table of {table} files")
    return validated(_read(spark, folder, fmt, avro_schema, f"{table}.*"), schema, table)


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """df, written once below the shared work folder, for jobs that read it several
    times: nothing is computed again, also not when an executor is lost."""
    path = fresh_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_history(history: DataFrame, path: str, fmt: str = "parquet",
                  records_per_file: int = DEFAULT_RECORDS_PER_FILE,
                  partition_by_namespace: bool = True) -> str:
    """Write master history rows under the fixed nested schema.

    By default a Parquet table is partitioned by h_namespace: article
    queries (namespace 0) then read only the article folder, the other
    namespaces' files are pruned before any is opened. Avro tables keep the
    namespace inside the records, as their fixed Avro schema has it."""
    conformed = history.select("h_title", "h_namespace", "h_id", "h_revisions")
    if not same_shape(conformed.schema, HISTORY):
        raise ValueError(f"history rows do not match the fixed schema: {conformed.schema.simpleString()}")
    partition = "h_namespace" if partition_by_namespace and fmt != AVRO_FORMAT else None
    return write_table(conformed, path, fmt, HISTORY_AVRO, records_per_file, partition)


def write_pagelinks(links: DataFrame, path: str, fmt: str = "parquet",
                    records_per_file: int = DEFAULT_RECORDS_PER_FILE) -> str:
    """Write master link rows under the fixed schema."""
    conformed = links.select("pl_from", "pl_namespace", "pl_title", "pl_from_namespace")
    if not same_shape(conformed.schema, PAGELINKS):
        raise ValueError(f"link rows do not match the fixed schema: {conformed.schema.simpleString()}")
    return write_table(conformed, path, fmt, PAGELINKS_AVRO, records_per_file)


def _read(spark: SparkSession, path: str, fmt: str, avro_schema: str, glob: str | None) -> DataFrame:
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if fmt == AVRO_FORMAT:
        return reader.format(_avro_format(spark)).option("avroSchema", avro_schema).load(path)
    try:
        return reader.format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], HISTORY if avro_schema is HISTORY_AVRO else PAGELINKS)  # no data files


def validated(df: DataFrame, expected, what: str) -> DataFrame:
    """df unchanged if its column names, types and nesting are the fixed
    ones; otherwise an error, never a partial result."""
    if not same_shape(df.schema, expected):
        raise ValueError(f"stored {what} table does not match the fixed schema: "
                         f"{df.schema.simpleString()}")
    return df


def scan_history_path(spark: SparkSession, path: str, fmt: str = "parquet",
                      glob: str | None = None) -> DataFrame:
    """Read a stored history table and check its nested schema. A table
    partitioned by namespace gets its columns back in the fixed order (the
    partition value is read as a number, hence the cast)."""
    df = _read(spark, path, fmt, HISTORY_AVRO, glob)
    if df.columns == ["h_title", "h_id", "h_revisions", "h_namespace"] \
            and isinstance(df.schema["h_namespace"].dataType, (T.IntegerType, T.LongType)):
        df = df.select("h_title", F.col("h_namespace").cast("bigint").alias("h_namespace"),
                       "h_id", "h_revisions")
    return validated(df, HISTORY, "history")


def scan_pagelinks_path(spark: SparkSession, path: str, fmt: str = "parquet",
                        glob: str | None = None) -> DataFrame:
    """Read a stored link table and check its schema."""
    return validated(_read(spark, path, fmt, PAGELINKS_AVRO, glob), PAGELINKS, "pagelinks")


def scan_history(spark: SparkSession, root: str, tier: str = "full", fmt: str = "parquet",
                 glob: str | None = None) -> DataFrame:
    """The history table of a tier of the lake."""
    return scan_history_path(spark, table_path(root, tier, "history"), fmt, glob)


def scan_pagelinks(spark: SparkSession, root: str, tier: str = "full", fmt: str = "parquet",
                   glob: str | None = None) -> DataFrame:
    """The link table of a tier of the lake."""
    return scan_pagelinks_path(spark, table_path(root, tier, "pagelinks"), fmt, glob)

"""Read uploaded files into DataFrames and archive their original bytes in the raw zone."""

import re
import uuid
from collections.abc import Collection, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    sha2,
    substr,
    substring_index,
    timestamp_millis,
    when,
    xxhash64,
)

from tillhouse.filesystem import Folder
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.parallel import repartition_small_scan
from tillhouse.plans.scratch import checkpoint
from tillhouse.schemas import UPLOADS, WORKBOOK_UPLOADS, to_ddl

# One or more folders, globs or Parquet tables of packed files.
Sources = str | Sequence[str]
# (file pattern, kind) pairs, with * and ? as wildcards. The first matching pattern wins.
KindRules = Sequence[tuple[str, str]]

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
UPLOADS_WITH_FORMAT = {**WORKBOOK_UPLOADS, "format": "string"}
XLSX, CSV, OTHER = "xlsx", "csv", "other"
# Tasks per core needed to balance the load, since file sizes are heavily skewed.
FILE_WAVES = 4
ARCHIVE_SCHEMA = {
    "format": "string",
    "file_id": "bigint",
    "file_name": "string",
    "arrived_at": "timestamp_ntz",
    "sha256": "string",
    "content": "binary",
}
_ARCHIVE_KEY = ("format", "file_id", "sha256")
# Matches names that Spark's file listing skips, in any path segment.
_HIDDEN_PATH_PATTERN = re.compile(r"(?:^|/)[_.]|\._COPYING_$")


def _infer_kind(path: Column, kind_rules: KindRules) -> Column:
    kind = lit(None).cast("string")
    for pattern, kind_name in reversed(kind_rules):
        regex = re.escape(pattern).replace(r"\*", ".*").replace(r"\?", ".")
        kind = when(path.rlike(rf"(?ius)(?:^|/){regex}\z"), kind_name).otherwise(kind)
    return kind


def as_uploads(binary_files: DataFrame, kind_rules: KindRules = ()) -> DataFrame:
    """Convert a ``binaryFile`` scan or stream to the uploads schema.

    The file id is a hash of the path, and the format is inferred from the case-insensitive
    extension. Legacy ``.xls`` files are treated as workbooks so they get reported as unreadable.
    The kind is null if no rule matches.
    """
    path = col("path")
    file_format = when(path.rlike(r"(?i)\.xls[xm]?\z"), XLSX).when(
        path.ilike("%.csv"), CSV
    )
    return binary_files.select(
        xxhash64(path).alias("file_id"),
        path.alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        "content",
        _infer_kind(path, kind_rules).alias("kind"),
        file_format.otherwise(OTHER).alias("format"),
    )


def _split_glob(spark: SparkSession, source: str) -> tuple[Folder, str]:
    """Split ``source`` into the base folder before any wildcard and the glob relative to it."""
    base_path, *glob_tail = re.split(r"[^/]*[*?\[{]", source, maxsplit=1)
    return Folder(spark, base_path or "."), (
        source[len(base_path) :] if glob_tail else ""
    )


def exclude_skipped_files(binary_files: DataFrame, source: str) -> DataFrame:
    """Drop the files handled by :func:`read_skipped_files` from a scan or stream of ``source``."""
    root = _split_glob(binary_files.sparkSession, source)[0].uri("")
    rel_path = substr("path", lit(len(root) + 1))
    return binary_files.filter(
        ~rel_path.rlike(_HIDDEN_PATH_PATTERN.pattern) & (col("length") > 0)
    )


def read_skipped_files(
    spark: SparkSession,
    source: str,
    scratch_dir: str,
    known_paths: Collection[str] = (),
) -> DataFrame | None:
    """Read the files Spark skips under ``source`` as ``binaryFile`` rows, or ``None`` if none.

    Spark ignores empty files and files whose names start with ``_`` or ``.``. These are copied to
    ``scratch_dir`` under non-hidden names. Files in ``known_paths`` are excluded.
    """
    base_dir, pattern = _split_glob(spark, source)
    copy_dir = Folder(spark, f"{scratch_dir}/{uuid.uuid4().hex}")
    skipped = []
    for name, size in base_dir.files(pattern):
        if (not size or _HIDDEN_PATH_PATTERN.search(name)) and base_dir.uri(
            name
        ) not in known_paths:
            copy_name = str(len(skipped))
            base_dir.copy(name, copy_dir, copy_name)
            skipped.append(
                {
                    "copy": copy_name,
                    "path": base_dir.uri(name),
                    "at": base_dir.modified(name),
                }
            )
    if not skipped:
        return None
    binary_files = spark.read.format("binaryFile").load(copy_dir.path)
    contents = binary_files.select(
        substring_index("path", "/", -1).alias("copy"), "content"
    )
    listing = spark.createDataFrame(pa.Table.from_pylist(skipped))
    return listing.join(contents, "copy", "left").select(
        "path",
        timestamp_millis("at").alias("modificationTime"),
        coalesce("content", lit(b"")).alias("content"),
    )


def _read_source(
    spark: SparkSession, source: str, scratch_dir: str, kind_rules: KindRules
) -> DataFrame:
    if source.rstrip("/").endswith(".parquet"):
        packed_df = spark.read.parquet(source)
        defaults = {
            "kind": lit(None),
            "format": lit(XLSX if "kind" in packed_df.columns else CSV),
        }
        provided = {
            name: packed_df[name] for name in defaults if name in packed_df.columns
        }
        metadata_cols = (
            value.cast("string").alias(name)
            for name, value in (defaults | provided).items()
        )
        return packed_df.select(*UPLOADS, *metadata_cols)
    binary_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    )
    uploads = as_uploads(exclude_skipped_files(binary_files, source), kind_rules)
    skipped_df = read_skipped_files(spark, source, scratch_dir)
    return (
        uploads
        if skipped_df is None
        else uploads.unionByName(as_uploads(skipped_df, kind_rules))
    )


def read_uploads(
    spark: SparkSession, sources: Sources, scratch_dir: str, kind_rules: KindRules = ()
) -> DataFrame:
    """Read ``sources`` recursively into one row per file, valid while ``scratch_dir`` exists.

    Millions of small files are slow to list and open, so a source ending in ``.parquet`` is read
    as a table of packed files instead. If that table has no ``format`` column, its files are
    treated as workbooks when it has a ``kind`` column, and as CSV files otherwise.
    """
    paths = [sources] if isinstance(sources, str) else sources
    return reduce(
        DataFrame.union,
        (_read_source(spark, path, scratch_dir, kind_rules) for path in paths),
    )


def repartition_for_decoding(uploads: DataFrame) -> DataFrame:
    """Repartition uploads so that a few large files do not cause straggler tasks."""
    return repartition_small_scan(uploads.drop("arrived_at"), FILE_WAVES)


def read_archive(spark: SparkSession, raw_zone: str) -> DataFrame:
    """Read all archived files, including their content."""
    return (
        spark.read.schema(to_ddl(ARCHIVE_SCHEMA))
        .parquet(raw_zone)
        .select(*ARCHIVE_SCHEMA)
    )


def archive(uploads: DataFrame, raw_zone: str) -> None:
    """Append uploads that are not already in the raw zone.

    The zone is append-only: files deleted from the upload folder are retained, and both versions
    of a file modified in place are kept.
    """
    spark = uploads.sparkSession
    files = uploads.withColumn("sha256", sha2("content", 256))
    if Folder(spark, raw_zone).names():
        # Compare only the keys to avoid shuffling the content of already archived files.
        archived_df = read_archive(spark, raw_zone)
        new_keys = files.select(*_ARCHIVE_KEY).join(
            archived_df, list(_ARCHIVE_KEY), "anti"
        )
        files = lookup_join(
            files, checkpoint(new_keys.drop("sha256")), ["format", "file_id"], "semi"
        )
    files.select(*ARCHIVE_SCHEMA).write.parquet(
        raw_zone, mode="append", partitionBy="format"
    )


def archive_listing(spark: SparkSession, raw_zone: str) -> DataFrame:
    """List the archived files, with size and SHA-256 computed from the stored bytes."""
    return read_archive(spark, raw_zone).select(
        "format",
        "file_id",
        "file_name",
        length("content").cast("bigint").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
    )

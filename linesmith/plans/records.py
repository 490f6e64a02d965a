"""Keyed-record jobs: Parquet scans, de-duplication, key statistics and rewrites.

The record files carry their own schema, read from the files at run time.
Re-delivered records are exact copies sharing a record_id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.operators import cluster_by_key
from linesmith.session import fresh_output_dir
from linesmith.sinks import normalize_codec, read_exact_csv, write_exact_csv, write_parquet
from linesmith.sources.lines import table_path

CLUSTER_KEYS = ["field1", "field2"]
DEFAULT_ROW_GROUP_BYTES = 128 << 20


def read_records(spark: SparkSession, path: str, recursive: bool = False,
                 merge_schema: bool = False) -> DataFrame:
    """All rows of a Parquet dataset with the schema stored in its files.

    Marker files (names starting with '_' or '.') are skipped; an unreadable
    data file fails the job rather than yielding fewer rows.  ``recursive``
    reads files in nested folders (without partition discovery) and
    ``merge_schema`` unions the schemas of all files instead of taking one.
    """
    return (spark.read.option("ignoreCorruptFiles", "false")
            .option("recursiveFileLookup", str(recursive).lower())
            .option("mergeSchema", str(merge_schema).lower())
            .parquet(path))


def scan_keyed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every keyed record as stored, with the schema found in the files."""
    return read_records(spark, table_path(base_dir, "keyed_records"))


def combine_deliveries(spark: SparkSession, paths: list[str], out_dir: str, codec: str = "snappy") -> DataFrame:
    """Parquet deliveries written under different schemas as one table, written and read back.

    Columns and fields of structs are matched by name; where a delivery lacks
    one, it is null.  Numbers take the wider type.  The columns are in the
    order of the delivery that has most of them.
    """
    parts = sorted((read_records(spark, p) for p in paths), key=lambda df: (-len(df.columns), df.schema.json()))
    write_parquet(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), out_dir, codec)
    return read_records(spark, out_dir)


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per record_id (copies are identical), combined map-side."""
    return records.dropDuplicates(["record_id"])


def dedupe_keyed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record_id of the keyed records."""
    return dedupe_records(scan_keyed_records(spark, base_dir))


def key_counts(records: DataFrame) -> DataFrame:
    """Rows and distinct record_ids per (field1, field2); null is a key of its own.

    Counted per (key, record_id) first, which spreads a hot key over many
    tasks, then summed per key.
    """
    per_record = records.groupBy(*CLUSTER_KEYS, "record_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_record.groupBy(*CLUSTER_KEYS)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("records")))


def keyed_records_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct records per (field1, field2) key, showing key skew."""
    return key_counts(scan_keyed_records(spark, base_dir))


def export_csv(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """Write records as headerless CSV in schema order and read the files back as text."""
    write_exact_csv(records, out_dir)
    return read_exact_csv(spark, out_dir, records.columns)


def parquet_to_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed records exported as headerless CSV and read back as text columns."""
    return export_csv(spark, scan_keyed_records(spark, base_dir),
                      fresh_output_dir(spark, "keyed_records_csv"))


def recompress(spark: SparkSession, records: DataFrame, out_dir: str, codec: str = "none") -> DataFrame:
    """Copy records to Parquet under ``codec`` (none, snappy or gzip) and read them back.

    The codec is checked before anything is written.  A narrow copy: no
    shuffle, one output file per input split.
    """
    normalize_codec(codec)
    write_parquet(records, out_dir, codec)
    return read_records(spark, out_dir)


def parquet_recompress(spark: SparkSession, base_dir: str, codec: str = "none") -> DataFrame:
    """The keyed records copied under a chosen codec and read back."""
    normalize_codec(codec)
    return recompress(spark, scan_keyed_records(spark, base_dir),
                      fresh_output_dir(spark, "keyed_records_copy"), codec)


def cluster_records(spark: SparkSession, records: DataFrame, out_dir: str,
                    num_files: int | None = None,
                    row_group_bytes: int = DEFAULT_ROW_GROUP_BYTES, codec: str = "snappy") -> DataFrame:
    """Rewrite records so that each (field1, field2) key is one contiguous run in one file.

    Range partitioning on the typed keys gives at most ``num_files`` files (by
    default as many as the data's size calls for), each holding a contiguous key range in ascending order (nulls first);
    every row and column is kept.
    """
    clustered = cluster_by_key(records, CLUSTER_KEYS, num_files)
    write_parquet(clustered, out_dir, codec, row_group_bytes=row_group_bytes)
    return read_records(spark, out_dir)


def parquet_cluster(spark: SparkSession, base_dir: str, num_files: int | None = None,
                    row_group_bytes: int = DEFAULT_ROW_GROUP_BYTES) -> DataFrame:
    """The keyed records rewritten with each (field1, field2) key contiguous in one file, read back."""
    return cluster_records(spark, scan_keyed_records(spark, base_dir),
                           fresh_output_dir(spark, "keyed_records_clustered"),
                           num_files, row_group_bytes)

"""Supplier catalog feed: paginated JSON records fetched from an API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.json_text import parse_flat_object_array, member_value_sql
from quayside.operators.frames import with_column_evaluated_once
from quayside.schema import LANDED_AT, SKUS, SUPPLIERS
from quayside.sources.feed import HAS_UNKNOWN_COLUMN, KEY_COLUMNS, Feed, json_record_sql
from quayside.sources.files import StoragePath

FEED_NAME = "catalog"

# Each endpoint is named for the table that it serves.
ENDPOINTS = (SUPPLIERS, SKUS)

PAGE_SCHEMA = "page_id bigint, endpoint string, fetched_at timestamp, body string"

_LOG_FORMATS = {"parquet": "parquet", "jsonl": "json"}


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read pages from a directory of ``<endpoint>/<page id>.json`` files or from a response log.

    A response log is a file or directory named ``*.parquet`` or ``*.jsonl`` (JSON Lines).
    """
    source = StoragePath(spark, path)
    if log_format := _LOG_FORMATS.get(str(source).rpartition(".")[2]):
        return spark.read.load(source.pattern, log_format, PAGE_SCHEMA)
    files_df = spark.read.text(
        source.pattern,
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter="[0-9]*.json",
    )
    return files_df.selectExpr(
        r"bigint(regexp_extract(_metadata.file_name, r'^\d+', 0)) AS page_id",
        "split_part(_metadata.file_path, '/', -2) AS endpoint",
        "_metadata.file_modification_time AS fetched_at",
        "value AS body",
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Parse and validate pages from known endpoints, returning one load per page.

    ``objects`` holds the parsed records and ``names`` the columns inferred from the first record.
    """
    null_key_sql = (
        f"exists({KEY_COLUMNS}, name -> {member_value_sql('record', 'name')} IS NULL)"
    )
    missing_field_sql = "size(array_except(names, map_keys(record))) > 0"
    reason_sql = f"""
        CASE WHEN objects IS NULL THEN 'malformed'
             WHEN {HAS_UNKNOWN_COLUMN} THEN 'unknown_column'
             WHEN exists(objects, record -> {null_key_sql}) THEN 'null_key'
             WHEN exists(objects, record -> {missing_field_sql}) THEN 'missing_field' END"""
    known_pages_df = pages.filter(
        F.col("endpoint").isin([table.name for table in ENDPOINTS])
    )
    return (
        with_column_evaluated_once(
            known_pages_df, "objects", parse_flat_object_array("body")
        )
        .selectExpr(
            "page_id AS load_id",
            "concat('raw_', endpoint) AS table_name",
            "fetched_at",
            "objects",
            f"array_remove(map_keys(get(objects, 0)), '{LANDED_AT}') AS names",
            "coalesce(array_size(objects), 0L) AS record_count",
        )
        .withColumn("reason", F.expr(reason_sql))
    )


def accepted_records(judged: DataFrame) -> DataFrame:
    """Explode valid pages into records. Each record supplies only its page's columns."""
    page_cols = "load_id", "table_name", "fetched_at"
    explode_sql = "posexplode(if(reason IS NULL, objects, NULL)) AS (record_no, record)"
    return judged.selectExpr(*page_cols, "names AS supplied", explode_sql).selectExpr(
        *page_cols, "supplied", "record_no", *json_record_sql("record")
    )


def catalog_feed(pages: DataFrame, work: StoragePath) -> Feed:
    """Build the catalog feed, parsing each page once and storing validation results in ``work``."""
    return Feed.of(FEED_NAME, ENDPOINTS, validate_pages(pages), accepted_records, work)

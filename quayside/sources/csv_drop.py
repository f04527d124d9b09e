"""CSV drop source: reads a folder of nightly extracts.

Each file is named after its table, e.g. ``skus.csv``. Multiple drops go in subfolders named with an
increasing number or date, e.g. ``2025-07-01/skus.csv``. That number is the ``file_id``, which sets
the order in which files are applied. A file contains an optional ``#`` banner, a header and one
record per line. Large files are split across tasks like any other text input.

``skus.csv`` may also be a folder of part files, with lines numbered consecutively across parts. A
part named ``*.csv`` has its own header, as in an export. Other parts are chunks of a single file.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.csv_text import split_fields
from quayside.operators.frames import create_small_df, union_all
from quayside.operators.joins import lookup_join
from quayside.operators.running import RangePartitionedRows
from quayside.schema import TABLES, SourceTable
from quayside.session import run_concurrently
from quayside.sources.feed import HAS_UNKNOWN_COLUMN, KEY_COLUMNS, Feed
from quayside.sources.files import StoragePath
from quayside.sources.scratch import materialize

FEED_NAME = "csv"

# Columns that identify a logical file, i.e. the lines that share a header.
FILE_COLUMNS = ["file_id", "table_name", "first_line"]

# Match the path suffix: file ID, table name and part file. Spark's Hive-style partition
# folders, e.g. ``file_id=7/file_name=skus.csv``, are also supported.
_FILE_ID_PATTERN = r"(?:file_id=)?(-?\d[\d-]*)"
_PATH_PATTERN = rf"(?:/{_FILE_ID_PATTERN})?/(?:file_name=)?(\w+)\.csv(/[^/]+)?$"
_DATE_DASH_PATTERN = r"(?<=\d)-"

# Broadcast threshold for the lookup tables joined to the lines: split offsets (one row per input
# split) and multiline spans (one row per line of a multiline record).
_MAX_BROADCAST_ROWS = 100_000


class DropFile(NamedTuple):
    file_id: int
    table: SourceTable
    path: str


def list_drop_files(
    spark: SparkSession,
    folder: str,
    tables: Sequence[SourceTable] = TABLES,
    closed: DataFrame | None = None,
) -> list[DropFile]:
    """List the files for ``tables`` in a drop folder, ignoring all other files.

    Numbered subfolders whose ``file_id`` is in ``closed`` are skipped without being listed.
    """
    search_paths = [root := StoragePath(spark, folder)]
    if closed is not None:
        names_df = create_small_df(
            spark, [(name,) for name in root.names()], "name string"
        )
        drops_df = names_df.withColumn(
            "file_id", _extract_file_id("name", f"^{_FILE_ID_PATTERN}$")
        )
        open_drops_df = drops_df.join(closed, "file_id", "left_anti").filter(
            "name NOT RLIKE '^[._]'"
        )
        search_paths = [root / row.name for row in open_drops_df.collect()]
    text_df = spark.read.text(
        [path.pattern for path in search_paths], recursiveFileLookup=True
    )
    return identify_files(map(unquote, text_df.inputFiles()), tables)


def _extract_file_id(column: str, pattern: str) -> Column:
    return F.regexp_replace(
        F.regexp_extract(column, pattern, 1), _DATE_DASH_PATTERN, ""
    ).try_cast("long")


def identify_files(
    paths: Iterable[str], tables: Sequence[SourceTable]
) -> list[DropFile]:
    """Map paths to the drop files for ``tables``, grouping part files by their parent folder."""
    tables_by_name = {table.name: table for table in tables}
    files: dict[tuple[int, SourceTable], str] = {}
    for path in paths:
        match = re.search(_PATH_PATTERN, path)
        if not match or match[2] not in tables_by_name:
            continue
        file_key = (
            int(re.sub(_DATE_DASH_PATTERN, "", match[1] or "0")),
            tables_by_name[match[2]],
        )
        base_path = path.removesuffix(match[3] or "")
        if files.setdefault(file_key, base_path) != base_path:
            raise ValueError(
                f"cannot tell whether {files[file_key]} or {base_path} came first: "
                "put each drop in a folder named by a rising number or date"
            )
    return [DropFile(*file_key, path) for file_key, path in files.items()]


def read_lines(
    files: Sequence[DropFile], work_dir: StoragePath, multiline: bool = False
) -> DataFrame:
    """Return one row per line, with ``FILE_COLUMNS``, ``line_no`` and ``line_text``.

    Spark sizes input splits based on the available cores, so splits can differ between scans. The
    files are therefore scanned once, materialized in ``work_dir`` and numbered from that copy.
    Each file also gets an empty placeholder line 0, so that zero-byte files are still represented.

    With ``multiline``, quoted fields may contain line breaks, and each record counts as one line.
    """
    placeholders_df = create_small_df(
        work_dir.spark,
        [(file.file_id, file.table.raw_name, 1, 0, "") for file in files],
        "file_id bigint, table_name string, first_line bigint, line_no bigint, line_text string",
    ).coalesce(1)
    if not files:
        return placeholders_df
    staged_df = _materialize_lines(files, work_dir / "csv_lines")
    lines_df = staged_df.join(
        _compute_split_offsets(staged_df, work_dir),
        ["table_name", "path", "split_start"],
    )
    lines_df = lines_df.selectExpr(
        *FILE_COLUMNS, "row_id + line_offset AS line_no", "line_text"
    )
    if multiline:
        lines_df = _merge_multiline_records(lines_df, work_dir)
    strip_cr_sql = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    return lines_df.selectExpr(
        *FILE_COLUMNS, "line_no", f"{strip_cr_sql} AS line_text"
    ).union(placeholders_df)


def _materialize_lines(files: Sequence[DropFile], folder: StoragePath) -> DataFrame:
    """Materialize the lines partitioned by table, so that reads can prune the other tables.

    Each table is written by a separate job, because a partitioned write would sort all lines first.
    """

    def materialize_table(table: SourceTable) -> DataFrame:
        paths = [
            StoragePath(folder.spark, file.path)
            for file in files
            if file.table is table
        ]
        lines_df = folder.spark.read.text(
            [path.pattern for path in paths], lineSep="\n"
        ).selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS row_id",
            "value AS line_text",
        )
        return materialize(lines_df, folder / f"table_name={table.raw_name}", "zstd")

    tables = {file.table for file in files}
    staged_dfs = run_concurrently(
        folder.spark, [partial(materialize_table, table) for table in tables]
    )
    schema = f"{staged_dfs[0].schema.toDDL()}, table_name string"
    return folder.spark.read.schema(schema).parquet(folder.pattern)


def _compute_split_offsets(stored: DataFrame, work_dir: StoragePath) -> DataFrame:
    """Return each input split's file and the offset from its consecutive row IDs to line numbers."""
    order_columns = F.length("path"), "path", "split_start"
    running_window = Window.partitionBy("file_id", "table_name").orderBy(*order_columns)
    part_start_sql = (
        "min(last_line - line_count + 1) OVER (PARTITION BY file_id, table_name, path)"
    )
    observation = Observation()
    splits_df = (
        stored.groupBy("table_name", "path", "split_start")
        .agg(F.count("*").alias("line_count"), F.max("row_id").alias("last_row_id"))
        .withColumn(
            "file_id", F.coalesce(_extract_file_id("path", _PATH_PATTERN), F.lit(0))
        )
        .withColumn("last_line", F.sum("line_count").over(running_window))
        .selectExpr(
            "*",
            "last_line - last_row_id AS line_offset",
            f"if(endswith(path, '.csv'), {part_start_sql}, 1) AS first_line",
        )
        .observe(observation, F.count("*").alias("count"))
    )
    splits_df = materialize(splits_df, work_dir / "csv_splits")
    return (
        F.broadcast(splits_df)
        if observation.get["count"] <= _MAX_BROADCAST_ROWS
        else splits_df
    )


def _merge_multiline_records(lines_df: DataFrame, work_dir: StoragePath) -> DataFrame:
    """Merge the lines of each multiline record into one row, keeping its first line number.

    A multiline record starts at a line with an odd number of quotes and ends at the next such line,
    so only those lines need sorting. A quote that is never closed ends on its own line. Other lines
    are shuffled only if the spans are too large to broadcast and their table has multiline records.
    """
    has_odd_quotes = """(length(line_text) - length(replace(line_text, '"'))) % 2 = 1"""
    boundaries = RangePartitionedRows.of(
        lines_df.filter(has_odd_quotes).drop("line_text"), *FILE_COLUMNS, "line_no"
    )
    spans_df = (
        boundaries.with_sums({"place": "1"}, by=FILE_COLUMNS)
        .rows.groupBy(*FILE_COLUMNS, F.expr("(place + 1) div 2"))
        .agg(F.min("line_no").alias("opened"), F.max("line_no").alias("closed"))
        .selectExpr(
            *FILE_COLUMNS, "opened", "explode(sequence(opened, closed)) AS line_no"
        )
    )
    spans_df = materialize(spans_df, work_dir / "csv_spans")
    counts = dict(spans_df.groupBy("table_name").count().collect())
    if not counts:
        return lines_df
    spans_df = spans_df.hint(
        "broadcast" if sum(counts.values()) <= _MAX_BROADCAST_ROWS else "merge"
    )
    has_spans = F.col("table_name").isin(list(counts))
    passthrough_df = lines_df.filter(~has_spans)
    lines_df = lines_df.filter(has_spans)
    merged_text_sql = r"array_join(array_sort(collect_list(struct(line_no, line_text))).line_text, '\n')"
    merged_df = (
        lines_df.join(spans_df, [*FILE_COLUMNS, "line_no"])
        .groupBy(*FILE_COLUMNS, "opened")
        .agg(F.expr(merged_text_sql).alias("line_text"))
        .withColumnRenamed("opened", "line_no")
    )
    return union_all(
        [
            passthrough_df,
            lines_df.join(spans_df, [*FILE_COLUMNS, "line_no"], "left_anti"),
            merged_df,
        ]
    )


def validate_files(lines_df: DataFrame) -> DataFrame:
    """Return one validated load per file, with its ``header_line`` and column ``names``, if any.

    A file with records is rejected if it has an invalid header or a null key. A key is null only
    when a line has too few fields, so one aggregation of the minimum field count is enough.
    """
    is_banner = "line_no = first_line AND startswith(line_text, '#')"
    content_filter = f"FILTER (WHERE line_text != '' AND NOT ({is_banner}))"
    is_field_missing = "array_position(names, name) NOT BETWEEN 1 AND fewest_fields"
    reason_sql = f"""
        CASE WHEN record_count = 0 THEN NULL
             WHEN {HAS_UNKNOWN_COLUMN} OR array_distinct(names) != names THEN 'unknown_column'
             WHEN exists({KEY_COLUMNS}, name -> {is_field_missing}) THEN 'null_key' END"""
    return (
        lines_df.withColumn("fields", F.size(split_fields("line_text")))
        .groupBy(FILE_COLUMNS)
        .agg(
            F.expr(f"min(struct(line_no, line_text)) {content_filter} AS header"),
            F.expr(f"greatest(count(*) {content_filter} - 1, 0) AS record_count"),
            # collect_set makes Spark use hash aggregation, which avoids sorting the lines.
            F.expr(f"array_min(collect_set(fields) {content_filter}) AS fewest_fields"),
        )
        .withColumn("names", split_fields("header.line_text"))
        .selectExpr(
            *FILE_COLUMNS,
            "header.line_no AS header_line",
            "header.line_text AS header_text",
            "names",
            "file_id AS load_id",
            "record_count",
            f"{reason_sql} AS reason",
        )
    )


def parse_records(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Parse the non-empty lines after each header into ``texts`` and attach the file metadata."""
    return (
        lookup_join(lines_df, files_df.drop("header_text"), FILE_COLUMNS, "inner")
        .filter("line_no > header_line AND line_text != ''")
        .withColumn("texts", split_fields("line_text"))
    )


def explode_fields(lines_df: DataFrame) -> DataFrame:
    """Return one row per record and header column. Missing trailing fields are null."""
    return (
        parse_records(lines_df, validate_files(lines_df))
        .selectExpr("*", "posexplode(names) AS (place, column_name)")
        .selectExpr(
            "file_id",
            "line_no",
            "place + 1 AS field_no",
            "table_name",
            "column_name",
            "get(texts, place) AS field_value",
        )
    )


def build_csv_feed(lines_df: DataFrame, work_dir: StoragePath) -> Feed:
    """Build a feed from CSV lines, materializing the validation results in ``work_dir``."""

    def get_accepted_records(files_df: DataFrame) -> DataFrame:
        return parse_records(lines_df, files_df.filter("reason IS NULL")).selectExpr(
            "load_id",
            "table_name",
            "line_no AS record_no",
            "names",
            "texts",
            "names AS supplied",
        )

    return Feed.of(
        FEED_NAME, TABLES, validate_files(lines_df), get_accepted_records, work_dir
    )

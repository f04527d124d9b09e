"""Export tables as CSV files with a banner line, and read those files back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.csv_text import join_fields
from quayside.operators.frames import create_small_df
from quayside.schema import SourceTable
from quayside.sources.files import ManagedFolder, StoragePath

# The first line of every exported file.
BANNER = "# SYNTHETIC DATA"

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def write_csv(df: DataFrame, folder: ManagedFolder, banner: str = BANNER) -> None:
    """Write one file per partition, with a banner and header. An empty table gets only the banner.

    Spark's CSV writer does not support banners, so records are written as text and each task
    prepends the banner and header to its first record. No shuffle is needed.
    """
    is_first_row = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1) == 0
    preamble = F.when(is_first_row, f"{banner}\n{','.join(df.columns)}\n").otherwise("")
    _append_lines(df.select(F.concat(preamble, join_fields(df.schema))), folder)

    # Spark writes a file for the first partition even if it is empty.
    first_part, *other_parts = _parts(folder)
    if (folder / first_part).size() == 0:
        folder.remove(first_part)
        if not other_parts:
            _append_lines(
                create_small_df(folder.spark, [(banner,)], "line string"), folder
            )
    for part in _parts(folder):
        (folder / part).move_to(folder / part.replace(".txt", ".csv"))


def _parts(folder: StoragePath) -> list[str]:
    return [name for name in folder.names() if name.startswith("part-")]


def _append_lines(lines_df: DataFrame, folder: StoragePath) -> None:
    writer = lines_df.write.mode("append").option("maxRecordsPerFile", 0)
    writer.text(str(folder), compression="none")


def read_csv(folder: StoragePath, table: SourceTable) -> DataFrame:
    """Read an exported table as strings, with empty fields as null and header rows flagged.

    A data row cannot be mistaken for a header, because a typed column cannot contain its own name.
    """
    typed_column = table.typed_columns[0]
    return folder.spark.read.csv(
        folder.pattern,
        table.text_schema,
        comment="#",
        escape='"',
        charToEscapeQuoteEscaping='"',
        multiLine=True,
        lineSep="\n",
    ).withColumn("is_header", F.expr(f"{typed_column} <=> '{typed_column}'"))


def profile_csv(folder: StoragePath, table: SourceTable) -> DataFrame:
    """Return one row of summary statistics for reconciling an exported table with its source."""
    lengths = [f"coalesce(length({column}), 0L)" for column in table.columns]
    empty_flags = [f"int({length} = 0)" for length in lengths]
    return read_csv(folder, table).selectExpr(
        f"'{table.name}' AS dataset",
        f"max(concat_ws(',', {', '.join(table.columns)})) FILTER (WHERE is_header) AS header",
        "count_if(NOT is_header) AS row_count",
        f"coalesce(sum({' + '.join(empty_flags)}), 0) AS empty_fields",
        f"coalesce(sum({' + '.join(lengths)}) FILTER (WHERE NOT is_header), 0) AS text_length",
    )

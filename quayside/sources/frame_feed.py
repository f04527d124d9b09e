"""Wrap any DataFrame as a feed, for sources that Spark reads natively, such as JDBC or Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.schema import LANDED_AT, SourceTable
from quayside.sources.feed import HAS_NULL_KEY, HAS_UNKNOWN_COLUMN, Feed
from quayside.sources.files import StoragePath
from quayside.sources.scratch import materialize

FEED_NAME = "frame"


def build_dataframe_feed(
    df: DataFrame, table: SourceTable, sequence_column: str, work_dir: StoragePath
) -> Feed:
    """Build a single-load feed for ``table`` from the columns of ``df``, cast to strings.

    ``sequence_column`` is an additional integer column; for duplicate keys, the highest value wins.
    The source is read only once, so that validation and ingestion see the same data.
    """
    data_columns = [
        column for column in df.columns if column not in (sequence_column, LANDED_AT)
    ]
    load_metadata = {
        "load_id": F.lit(0).cast("bigint"),
        "table_name": F.lit(table.raw_name),
        "names": F.lit(data_columns),
        "supplied": F.lit(data_columns),
    }
    text_df = df.select(
        df[sequence_column].alias("record_no"),
        F.array(*[df[name].cast("string") for name in data_columns]).alias("texts"),
    )
    records_df = materialize(text_df, work_dir / "frame_records").withColumns(
        load_metadata
    )
    reason_sql = f"""
        CASE WHEN {HAS_UNKNOWN_COLUMN} THEN 'unknown_column'
             WHEN has_null_key THEN 'null_key' END"""
    validation_df = (
        records_df.selectExpr(
            "count(*) AS record_count", f"any({HAS_NULL_KEY}) AS has_null_key"
        )
        .withColumns(load_metadata)
        .withColumn("reason", F.expr(reason_sql))
    )
    return Feed.of(
        FEED_NAME,
        [table],
        validation_df,
        lambda loads_df: _keep_if_accepted(records_df, loads_df),
        work_dir,
    )


def _keep_if_accepted(records_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    return records_df.filter(F.lit(loads_df.first().reason is None))

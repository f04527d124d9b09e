"""Keyed upserts with partial updates, where each record sets its own subset of columns.

A *record* has the table's source columns plus three metadata columns: ``_supplied``, the names of
the columns it sets, including explicit nulls; ``_load_id``, its source file, page or delivery; and
``_record_no``, its position in that load. Applying records sequentially is equivalent to taking the
last supplied value per key and column. Because that is an aggregation, a load reduces to one *patch*
per key without reading the target table, patches from multiple loads merge the same way, and the
join to the target is one-to-one.

Webhook deliveries and streamed files may arrive out of order or more than once. Their records also
carry a precedence (``_turn``), which the table tracks per column so that an older load cannot
overwrite a newer one, whichever job ingests them. Records without a precedence always apply.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.sizing import with_join_hint
from quayside.schema import LANDED_AT, ColumnType, SourceTable

SUPPLIED = "_supplied"
LOAD_ID = "_load_id"
RECORD_NO = "_record_no"
PRECEDENCE = "_turn"

# Sequence number that increases with each patch set applied to a table.
PATCH_NO = "_patch_no"

# Highest precedence applied to each value column of a stored row, followed by the row-level maximum.
LOAD_IDS = "_load_ids"


class JoinHints(NamedTuple):
    """Join hints for the patches and the stored rows. Spark picks the strategy if a hint is unset.

    Set ``whole_table`` for full-table reads, so the stored rows are scanned and joined only once.
    """

    to_patches: str | None = None
    to_stored: str | None = None
    whole_table: bool = False


class UpsertRule(NamedTuple):
    """Defines how patches are applied to a table.

    ``sql`` builds a query over ``{stored}`` and ``{patches}``, for either one patch set or several
    numbered ones. The query works for both DataFrames and catalog views, and joins on the unmodified
    key to avoid shuffling rows bucketed by it. ``columns`` and ``patch_columns`` map column names to
    types. ``dated_by`` is the key's date column, if any.
    """

    key: tuple[str, ...]
    columns: Mapping[str, str]
    patch_columns: Mapping[str, str]
    sql: Callable[[bool, JoinHints], str]
    dated_by: str | None = None

    def apply(
        self, stored: DataFrame, patches: DataFrame, several: bool = False
    ) -> DataFrame:
        """Return the stored rows with the patches applied."""
        return stored.sparkSession.sql(
            self.sql(several, JoinHints()), stored=stored, patches=patches
        )


def row_upsert_rule(
    columns: Mapping[str, str], key: Sequence[str], keep: str = "true"
) -> UpsertRule:
    """Build a full-row upsert rule, where patches replace all stored rows with the same key.

    Patches that do not satisfy the ``keep`` predicate act as deletes.
    """
    select_list = ", ".join(columns)
    key_list = ", ".join(key)
    is_latest = f"{PATCH_NO} = max({PATCH_NO}) OVER (PARTITION BY {key_list})"

    def build_sql(several: bool, joins: JoinHints) -> str:
        return f"""
            SELECT {_hint_sql(joins.to_patches, "patch")} {select_list}
            FROM {{stored}} ANTI JOIN {{patches}} AS patch USING ({key_list})
            UNION ALL
            SELECT {select_list}
            FROM (SELECT *, {is_latest if several else "true"} AS _last FROM {{patches}})
            WHERE _last AND {keep}"""

    return UpsertRule(tuple(key), columns, columns, build_sql)


def column_upsert_rule(table: SourceTable) -> UpsertRule:
    """Build an upsert rule for ``collapse_to_patches`` output that updates only supplied columns."""
    columns = dict.fromkeys(table.columns, "string")
    columns |= {LANDED_AT: "timestamp", LOAD_IDS: "array<bigint>"}
    patch_columns = dict.fromkeys(table.key, "string") | {
        PRECEDENCE: "bigint",
        LANDED_AT: "timestamp",
    }
    for column in table.value_columns:
        patch_columns[f"_new_{column}"] = f"struct<{PRECEDENCE}: bigint, value: string>"
    date_column = next(
        (column for column in table.key if table.kinds[column] is ColumnType.DATE), None
    )
    return UpsertRule(
        table.key,
        columns,
        patch_columns,
        partial(_column_upsert_sql, table),
        date_column,
    )


def _hint_sql(hint: str | None, relation: str) -> str:
    return f"/*+ {hint}({relation}) */" if hint else ""


def _column_upsert_sql(table: SourceTable, several: bool, joins: JoinHints) -> str:
    key_list = ", ".join(table.key)
    non_key_columns = [*table.value_columns, LANDED_AT, LOAD_IDS]
    select_exprs = {column: column for column in table.columns}
    precedence_exprs = []
    for index, column in enumerate(table.value_columns):
        patch_col = f"_new_{column}"
        stored_precedence = f"get({LOAD_IDS}, {index})"
        skip_condition = (
            f"{patch_col} IS NULL OR {patch_col}.{PRECEDENCE} < {stored_precedence}"
        )
        fallback = column
        if several:
            skip_condition += f" OR {patch_col}.{PATCH_NO} < _plain_{column}.{PATCH_NO}"
            fallback = f"if(_plain_{column} IS NULL, {column}, _plain_{column}.value)"
        select_exprs[column] = (
            f"if({skip_condition}, {fallback}, {patch_col}.value) AS {column}"
        )
        precedence_exprs.append(
            f"greatest({patch_col}.{PRECEDENCE}, {stored_precedence})"
        )
    precedence_exprs.append(f"greatest({PRECEDENCE}, array_max({LOAD_IDS}))")
    single_set_sql = (
        f"SELECT * EXCEPT ({LANDED_AT}), {LANDED_AT} AS _patched_at FROM {{patches}}"
    )
    stored_sql = f"(SELECT {key_list}, {', '.join(non_key_columns)} FROM {{stored}})"
    if joins.whole_table:
        join_sql = f"SELECT * FROM {stored_sql} FULL JOIN patch USING ({key_list})"
    else:
        # Unlike a full outer join, a left join plus an anti join allows predicate pushdown on the key.
        join_sql = f"""
            SELECT {_hint_sql(joins.to_patches, "patch")} * FROM {stored_sql} LEFT JOIN patch USING ({key_list})
            UNION ALL
            SELECT {_hint_sql(joins.to_stored, "known")} {key_list}, {"NULL, " * len(non_key_columns)}* EXCEPT ({key_list})
            FROM patch ANTI JOIN {{stored}} AS known USING ({key_list})"""
    return f"""
        WITH patch AS ({_merge_patch_sets_sql(table) if several else single_set_sql})
        SELECT {", ".join(select_exprs.values())},
            coalesce(_patched_at, {LANDED_AT}) AS {LANDED_AT},
            if({PRECEDENCE} IS NULL, {LOAD_IDS}, array({", ".join(precedence_exprs)})) AS {LOAD_IDS}
        FROM ({join_sql})"""


def _merge_patch_sets_sql(table: SourceTable) -> str:
    """Return SQL that merges multiple patch sets into one row per key.

    Only two patches can determine a column's value: the one with the highest precedence, and the
    latest one without a precedence.
    """
    key_list, agg_exprs = ", ".join(table.key), []
    for column in table.value_columns:
        patch_col = f"_new_{column}"
        latest = f"max(struct({patch_col}.{PRECEDENCE}, {PATCH_NO}, {patch_col}.value))"
        agg_exprs += [
            f"{latest} FILTER (WHERE {patch_col}.{PRECEDENCE} IS NOT NULL) AS {patch_col}",
            f"{latest} FILTER (WHERE {patch_col}.{PRECEDENCE} IS NULL AND {patch_col} IS NOT NULL) AS _plain_{column}",
        ]
    return f"""
        SELECT {key_list}, max({PRECEDENCE}) AS {PRECEDENCE}, max_by({LANDED_AT}, {PATCH_NO}) AS _patched_at,
            {", ".join(agg_exprs)}
        FROM {{patches}}
        GROUP BY {key_list}"""


def collapse_to_patches(
    records: DataFrame,
    table: SourceTable,
    landed_at: datetime | None = None,
    order_by: Sequence[str] = (LOAD_ID, RECORD_NO),
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate records into one patch per key.

    A patch timestamps its row with ``landed_at`` even if no value changes. ``_new_<column>`` holds
    the precedence and ``value`` of the last record that supplies the column. The struct is null if
    no record does, which is distinct from an explicit null value.

    Map-side aggregation shrinks the shuffle for hot keys but widens the rows of all other keys. If
    keys are mostly unique, set ``tasks`` to shuffle the unaggregated records into that many
    partitions instead.
    """
    bits = {column: 1 << index for index, column in enumerate(table.value_columns)}
    bitmask = " + ".join(
        f"if(array_contains({SUPPLIED}, '{name}'), {bits[name]}, 0)" for name in bits
    )
    records = records.withColumn(SUPPLIED, F.expr(bitmask))
    if tasks:
        records = records.repartition(tasks, *table.key)
    latest_values = [
        F.expr(
            f"max(struct({', '.join(order_by)}, struct({PRECEDENCE}, {column} AS value) AS cell)) "
            f"FILTER (WHERE ({SUPPLIED} & {bits[column]}) != 0)"
        )["cell"].alias(f"_new_{column}")
        for column in table.value_columns
    ]
    landed_at_col = F.lit(landed_at).cast("timestamp").alias(LANDED_AT)
    return records.groupBy(*table.key).agg(
        F.max(PRECEDENCE).alias(PRECEDENCE), landed_at_col, *latest_values
    )


def compute_cell_changes(
    stored: DataFrame, patches: DataFrame, table: SourceTable
) -> DataFrame:
    """Diff patches against the stored rows, returning one row per inserted key or updated value."""
    update_exprs = ", ".join(
        f"if(_new_{column} IS NULL OR _new_{column}.value <=> before.{column}, NULL, "
        f"{_cell_change_sql(column, 'update', f'before.{column}', f'_new_{column}.value')})"
        for column in table.value_columns
    )
    insert_expr = _cell_change_sql("*", "insert", "string(NULL)", "string(NULL)")
    join_keys = list(table.key)
    before_df = with_join_hint(stored.selectExpr(*join_keys, "struct(*) AS before"))
    return patches.join(before_df, join_keys, "left").selectExpr(
        *join_keys,
        f"inline(if(before IS NULL, array({insert_expr}), array_compact(array({update_exprs}))))",
    )


def _cell_change_sql(
    column: str, change_type: str, old_value: str, new_value: str
) -> str:
    return (
        f"struct('{column}' AS column_name, '{change_type}' AS change_type, "
        f"{old_value} AS old_value, {new_value} AS new_value)"
    )

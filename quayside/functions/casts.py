"""Cast raw landing strings to typed values.

Spark's casts are too lenient: ``2025-03`` and ``2025-03-15 or so`` would both parse as dates. Each
cast is therefore guarded by a strict format check for its type. The expressions are SQL strings, so
the DataFrame models and the published views share one definition.
"""

from __future__ import annotations

from quayside.schema import ColumnType

# These run on every value, so common formats take a fast path that avoids regular expressions.
# ``unhex`` is the cheapest way to rule out padding and punctuation; the cast then rejects a-f.
_CAST_TEMPLATES = {
    ColumnType.TEXT: "{text}",
    ColumnType.INT: r"""
        CASE WHEN {text} != '' AND unhex({text}) IS NOT NULL OR {text} RLIKE r'^ *[+-]?\d+ *\z'
             THEN try_cast({text} AS INT) END""",
    ColumnType.MONEY: r"""
        CASE WHEN {text} RLIKE r'^ *[+-]?\d+(\.\d+)? *\z'
             THEN try_cast({text} AS DECIMAL(12, 2)) END""",
    ColumnType.DATE: """
        CASE WHEN octet_length({text}) = 10 AND {text} >= '0001' AND instr({text}, '-') = 5
                  AND unhex(substr({text}, 9)) IS NOT NULL
             THEN try_cast({text} AS DATE) END""",
    ColumnType.FLAG: r"""
        CASE WHEN {text} = 'false' OR {text} RLIKE r'(?i)^ *(false|f|no|n|off|0) *\z' THEN false
             WHEN {text} = 'true' OR {text} RLIKE r'(?i)^ *(true|t|yes|y|on|1) *\z' THEN true
             END""",
}


def try_cast_sql(column_type: ColumnType, column: str) -> str:
    """Return SQL that casts a string column to ``column_type``, yielding null for invalid values."""
    return _CAST_TEMPLATES[column_type].format(text=column).strip()


def strict_cast_sql(column_type: ColumnType, column: str, table_name: str) -> str:
    """Like ``try_cast_sql``, but an invalid value fails the query, reporting its table and column."""
    if column_type is ColumnType.TEXT:
        return column
    message = f"concat('{table_name}.{column}: cannot read \"', {column}, '\" as {column_type}')"
    return f"coalesce({try_cast_sql(column_type, column)}, if({column} IS NULL, NULL, raise_error({message})))"

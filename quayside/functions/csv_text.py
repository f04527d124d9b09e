"""Parse and serialise CSV lines.

Spark's CSV reader requires one schema for all files and cannot distinguish empty fields from missing
ones. That does not suit landing, where each file has its own header and a missing field means null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Matches a comma, an optional quoted part that may lack its closing quote, then unquoted text.
_FIELD = r',(?:"((?:[^"]++|"")*+)"?)?([^,]*+)'


def split_fields(line: str) -> Column:
    """Split a CSV line into untrimmed fields, unescaping doubled quotes inside quoted parts."""
    quoted, unquoted = (
        f"regexp_extract_all(',' || {line}, r'{_FIELD}', {group})" for group in (1, 2)
    )
    return F.expr(
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
                 ELSE zip_with({quoted}, {unquoted}, (a, b) -> replace(a, '""', '"') || b) END"""
    )


def join_fields(schema: StructType) -> Column:
    """Serialise a row as a CSV record, writing nulls as empty fields.

    A first field starting with ``#`` is also quoted, so readers don't treat the record as a comment.
    """
    fields = []
    for index, column in enumerate(schema):
        field_sql = f"string({column.name})"
        if isinstance(column.dataType, StringType):
            quote_checks = [
                f"contains({field_sql}, '{char}')" for char in ('"', ",", r"\r", r"\n")
            ]
            quote_checks += [f"startswith({field_sql}, '#')"] if index == 0 else []
            quoted = f"""concat('"', replace({field_sql}, '"', '""'), '"')"""
            field_sql = f"if({' OR '.join(quote_checks)}, {quoted}, {field_sql})"
        fields.append(f"coalesce({field_sql}, '')")
    return F.expr(f"concat_ws(',', {', '.join(fields)})")

"""Compare column expressions with Python reference implementations. Corrupt inputs are synthetic."""

import csv
import json
import random
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from quayside.functions.casts import try_cast_sql
from quayside.functions.csv_text import split_fields
from quayside.functions.dates import utc_date, utc_hour
from quayside.functions.json_text import (
    parse_flat_object,
    parse_flat_object_array,
    member_value_sql,
)
from quayside.functions.ratios import (
    precise_ratio,
    rounded_ratio,
    rounded_sum,
    widen_to_decimal,
)
from quayside.operators.frames import create_small_df
from quayside.schema import ColumnType
from tests.support import collect_sorted_rows


def evaluate(spark, texts, column):
    df = create_small_df(spark, [(text,) for text in texts], "text string").repartition(
        2
    )
    return dict(df.select("text", column).collect())


def generate_mutations(samples, alphabet, count=3000):
    """Return the samples plus variants with a few characters replaced, inserted or deleted."""
    rng = random.Random(0)
    texts = set(samples)
    for _ in range(count):
        text = rng.choice(samples)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.add(text)
    return texts


def python_int(text):
    if re.fullmatch(" *[+-]?[0-9]+ *", text) and -(2**31) <= int(text) < 2**31:
        return int(text)


def python_money(text):
    if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text):
        amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return amount if abs(amount) < 10**10 else None


def python_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"[0-9]{4}(-[0-9]{2}){2}", text)
            else None
        )
    except ValueError:
        return None


def python_flag(text):
    truthy = dict.fromkeys("true t yes y on 1".split(), True)
    return (truthy | dict.fromkeys("false f no n off 0".split(), False)).get(
        text.strip(" ").lower()
    )


@pytest.mark.parametrize(
    ("kind", "read", "samples"),
    [
        (
            ColumnType.INT,
            python_int,
            ["", "12", " +7 ", "-2147483648", "2147483647", "000000000000003"],
        ),
        (
            ColumnType.MONEY,
            python_money,
            ["3.145", " -0.005", "9999999999.994", "7", "0." + "4" * 60],
        ),
        (ColumnType.DATE, python_date, ["2024-02-29", "0001-01-01", "1582-10-10"]),
        (ColumnType.DATE, python_date, ["2025-1-1 1", "2025-03", "2025-03-15 or so"]),
        (
            ColumnType.FLAG,
            python_flag,
            ["true", "false", " ON", "Off ", "y", "N", "1", "0", "yeſ"],
        ),
    ],
)
def test_try_cast_enforces_strict_formats(spark, kind, read, samples):
    texts = generate_mutations(samples, "0019--+.  \t\n\x7fTeaF٣")
    assert evaluate(spark, texts, F.expr(try_cast_sql(kind, "text"))) == {
        t: read(t) for t in texts
    }


@pytest.mark.parametrize("places", [1, 2, 4])
def test_ratios_round_half_away_from_zero(spark, places):
    pairs = [(n, d) for n in range(-210, 211) for d in (-8, 0, 3, 11, 160, 200, 4000)]
    df = create_small_df(spark, pairs, "n int, d int")

    def python_ratio(n, d):
        scaled = Fraction(n * 10**places, d)
        return int(scaled + Fraction(1 if scaled > 0 else -1, 2)) / 10**places

    for numerator in ("n", widen_to_decimal("n")):
        result_df = df.withColumn("ratio", rounded_ratio(numerator, "d", places))
        assert collect_sorted_rows(result_df) == [
            (n, d, python_ratio(n, d) if d else None) for n, d in pairs
        ]


def test_sum_of_repeating_decimals_rounds_half_up(spark):
    ratios = [precise_ratio("1", "30")] * 3 + [precise_ratio("1", "20")]
    assert spark.range(1).select(rounded_sum(ratios, 1)).first()[0] == 0.2


def test_split_fields_matches_csv_module(spark):
    samples = ["a,b,,c", '"a,""b""",c', '"open,b', ' "x" ,y\\', '"' + 'long""' * 2000]
    lines = generate_mutations(samples, '",, \\#', count=800) - {""}
    expected = {line: next(csv.reader([line])) for line in lines}
    assert evaluate(spark, lines, split_fields("text")) == expected


def test_json_parser_accepts_only_flat_objects_and_preserves_literals(spark):
    def python_flat_object(text):
        try:
            parsed = json.loads(text, parse_int=str, parse_float=str)
        except ValueError:
            return None
        if isinstance(parsed, dict) and not {dict, list} & set(
            map(type, parsed.values())
        ):
            return {
                k: str(v).lower() if isinstance(v, bool) else v
                for k, v in parsed.items()
            }

    samples = [
        '{"a":1.50,"b":-0,"c":1E3}',
        ' {\n"a": "x\\"y: 1.0\\u00f8", "b": true, "c": null } ',
        '{"a":{"b":1}}',
        '{"a":123456789012345678901234567890}',
        "{}",
    ]
    texts = generate_mutations(samples, "{}[],:\"'\\ 01.e\t")
    assert evaluate(spark, texts, parse_flat_object("text")) == {
        text: python_flat_object(text) for text in texts
    }


def test_large_json_array_is_parsed_without_truncation(spark):
    page = json.dumps([{"id": i / 2, "note": 'q"' * 50} for i in range(20_000)])
    last_element = F.element_at(parse_flat_object_array("text"), -1)
    assert evaluate(spark, [page], last_element)[page] == {
        "id": "9999.5",
        "note": 'q"' * 50,
    }


def test_duplicate_json_key_resolves_to_last_value(spark):
    df = create_small_df(spark, [('{"a":"1","b":"2","a":"3"}',)], "text string")
    parsed_df = df.select(parse_flat_object("text").alias("m"))
    assert tuple(
        parsed_df.selectExpr(
            member_value_sql("m", "'a'"), member_value_sql("m", "'z'")
        ).first()
    ) == ("3", None)


def test_date_and_hour_truncation_uses_utc(spark):
    df = create_small_df(
        spark, [(datetime(2025, 6, 1, 23, 59, tzinfo=UTC),)], "at timestamp"
    )
    assert collect_sorted_rows(
        df.select(utc_date("at").alias("day"), utc_hour("at").alias("hour"))
    ) == [(date(2025, 6, 1), datetime(2025, 6, 1, 23, tzinfo=UTC))]

"""Boundary tests for data quality gates and column tests."""

from datetime import timedelta

import pytest

from quayside.models.lineage import ModelRegistry
from quayside.operators.frames import create_small_df
from quayside.quality import gates
from quayside.quality.model_tests import (
    ColumnTest,
    column_test_report,
    find_duplicate_values,
)
from quayside.schema import SKUS, SUPPLIERS
from quayside.sources.warehouse import Warehouse
from tests.support import LANDED, records, collect_sorted_rows, write_raw_tables


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Return a warehouse with four suppliers, one with a null country, and no SKUs."""
    suppliers = records(
        "supplier_id country", (1, "DE"), (2, ""), (3, "n/a"), (4, None)
    )
    return Warehouse(
        spark, write_raw_tables(tmp_path_factory.mktemp("few"), suppliers=suppliers)
    )


@pytest.fixture
def profiles(warehouse):
    return gates.RawProfiles(warehouse)


@pytest.mark.parametrize(
    ("hours", "status"), [(24, "pass"), (72, "warn"), (72.01, "error")]
)
def test_freshness_at_threshold_gets_lower_severity(spark, warehouse, hours, status):
    freshness_df = gates.dq_source_freshness(
        spark, warehouse.root, LANDED + timedelta(hours=hours)
    )
    statuses = dict(collect_sorted_rows(freshness_df, "table_name", "status"))
    assert (statuses["raw_suppliers"], statuses["raw_skus"]) == (status, "error")


def test_unique_check_counts_duplicate_values_and_ignores_nulls(spark, warehouse):
    models = ModelRegistry(warehouse)
    rows = zip("123456789", ["a", "a", "a", "b", "", "", None, None, None], strict=True)
    models.use([("dim_sku", create_small_df(spark, rows, "sku_id string, id string"))])
    tests = [
        ColumnTest("dim_sku", "id", "not_null"),
        ColumnTest("dim_sku", "id", "unique"),
    ]
    report_df = column_test_report(models, tests)
    assert collect_sorted_rows(report_df, "test_name", "failures") == [
        ("not_null", 3),
        ("unique", 2),
    ]
    duplicates_df = find_duplicate_values(models, tests).drop(
        "model_name", "column_name"
    )
    assert collect_sorted_rows(duplicates_df) == [("", 2, "5", "6"), ("a", 3, "1", "3")]

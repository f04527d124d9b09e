"""Round-trip tests for the CSV export using Spark and Python. Edge-case strings are synthetic."""

import csv
import itertools
from pathlib import Path

from quayside.cli import main
from quayside.period import LOAD_CLOCK
from quayside.plans.export import find_latest_export, export_tables
from quayside.plans.landing import FeedSources, land
from quayside.schema import SKUS
from quayside.sources.csv_export import read_csv
from quayside.sources.warehouse import Warehouse
from tests.support import records, collect_sorted_rows, write_raw_tables


def test_export_preserves_values_and_writes_banner_to_every_file(
    spark, tmp_path, configure
):
    texts = ["".join(chars) for chars in itertools.product('",\r\n\\ #é\0', repeat=3)]
    skus = records(
        "sku_id description unit_cost abc_class", *[(t, t, " 1.5", t) for t in texts]
    )
    warehouse = Warehouse(spark, write_raw_tables(tmp_path / "store", skus=skus))
    previous_export_dir = export_tables(warehouse, tmp_path / "out")

    # Small input splits produce multiple files and leave the first task with no rows.
    warehouse.raw(SKUS).replace(warehouse.raw(SKUS).read(), expected_bytes=3 << 20)
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    export_dir = export_tables(warehouse, tmp_path / "out")
    assert (
        str(find_latest_export(spark, tmp_path / "out"))
        == str(export_dir)
        != str(previous_export_dir)
    )

    part_files = list(Path(str(export_dir), "skus.csv").glob("*.csv"))
    python_rows = []
    for file in part_files:
        with file.open(newline="", encoding="utf-8") as stream:
            banner, header, *rows = csv.reader(stream)
        assert (banner, header) == (["# SYNTHETIC DATA"], SKUS.columns)
        python_rows += map(tuple, rows)
    spark_df = (
        read_csv(export_dir / "skus.csv", SKUS).filter("NOT is_header").fillna("")
    )

    expected = sorted((text, text, "", "", "1.50", "", text) for text in texts)
    assert len(part_files) == 3
    assert sorted(python_rows) == expected
    assert collect_sorted_rows(spark_df, *SKUS.columns) == expected

    (empty_table_file,) = Path(str(export_dir), "suppliers.csv").glob("*.csv")
    assert empty_table_file.read_text() == "# SYNTHETIC DATA\n"


def test_multi_part_export_can_be_ingested(spark, tmp_path):
    skus = records(
        "sku_id description", *[(f"#{n}", f' "{n}", bolt') for n in range(50)]
    )
    source = Warehouse(spark, write_raw_tables(tmp_path / "source", skus=skus))
    source.raw(SKUS).replace(source.raw(SKUS).read(), expected_bytes=3 << 20)
    export_dir = export_tables(source, tmp_path / "out")

    target = Warehouse(spark, tmp_path / "copy")
    (load_result,) = land(target, FeedSources(drop=str(export_dir)), LOAD_CLOCK, [SKUS])
    assert load_result.tally("csv") == (3, 0, 50)
    assert collect_sorted_rows(
        target.read_raw(SKUS), *SKUS.columns
    ) == collect_sorted_rows(source.read_raw(SKUS).fillna(""), *SKUS.columns)


def test_restore_preserves_line_breaks_and_is_idempotent(spark, tmp_path, configure):
    texts = ["".join(chars) for chars in itertools.product('",\r\n\\ #é', repeat=3)]
    texts += ["first\n\n# second\r\n" * 300]
    skus = records(
        "sku_id description abc_class", *[(text, text, text) for text in texts]
    )
    source = Warehouse(spark, write_raw_tables(tmp_path / "source", skus=skus))
    source.raw(SKUS).replace(source.raw(SKUS).read(), expected_bytes=3 << 20)
    export_tables(source, tmp_path / "out")

    # Use small input splits so that records span split boundaries.
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 4000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    options = ["--warehouse", str(tmp_path / "copy"), "--schema-prefix", "restored_"]
    for _ in range(2):
        assert (
            main(["restore", "--export", str(tmp_path / "out"), *options], spark) == 0
        )
        restored_rows = collect_sorted_rows(
            spark.table("restored_raw.raw_skus"), *SKUS.columns
        )
        assert restored_rows == sorted(
            (text, text, "", "", "", "", text) for text in texts
        )
    assert spark.table("restored_raw.raw_suppliers").isEmpty()

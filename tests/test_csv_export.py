"""Test CSV exports of exchange tables that are too large for a spreadsheet."""

import csv
import gzip

from tests.builders import (
    configured,
    make_flow_mappings,
    build_voyage_tables,
    run,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from wakeledger import Model
from wakeledger.definitions import load_definitions
from wakeledger.plans import exports


def test_large_export_is_compressed_and_complete(spark, tmp_path, monkeypatch):
    tables = build_voyage_tables()
    tables["runs"] += [
        run(2, origin="SOUTHPORT"),
        run(3, origin=""),
        run(4, ship_type="Ferry"),
    ]
    tables["crosswalk"] += [
        entry for n in range(130) for entry in make_flow_mappings("CO2", f"flow-{n}")
    ]
    source = write_tables(tmp_path / "in", tables)
    monkeypatch.setattr(exports, "ROWS_PER_CSV_FILE", 100)
    totals_df = exports.export_exchange_csv(spark, source, out=f"{tmp_path}/out")
    assert_same_rows(
        totals_df, run_sql(load_definitions()["export_exchange_csv"], source)
    )

    row_counts = []
    for path in tmp_path.glob("out/exchanges/*/part-*"):
        with gzip.open(path, "rt", newline="", encoding="utf-8") as csv_file:
            row_counts.append(len(list(csv.DictReader(csv_file))))
    assert sum(row_counts) == 4 * 138 and max(row_counts) == 100


def test_partitioned_export_sorts_only_before_fan_out_join(
    spark, sample_folder, capsys
):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        exports._build_partitioned_exchanges(
            Model(spark, sample_folder)
        ).sortWithinPartitions("ship").explain()
    post_join_plan, _, pre_join_plan = capsys.readouterr().out.partition(
        "BroadcastHashJoin"
    )
    assert "Sort " not in post_join_plan and "Sort [ship" in pre_join_plan

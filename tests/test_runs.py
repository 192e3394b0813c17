"""Tests for multi-table pipeline runs: load modes, failure recovery and the CLI."""

from dataclasses import replace

import pytest

from tallybarn.accounting.ledgers import merged_to_landed_schema
from tallybarn.cli import main
from tallybarn.plans.accounting import accounting_ingest_run
from tallybarn.plans.refresh import (
    daily_close_run,
    full_reload_run,
    gold_refresh_run,
    guarded_publish_run,
)
from tallybarn.sources.files import read_typed_csv
from tallybarn.sources.tables import fingerprint
from tallybarn.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    write_landed_file,
    landing,
    collect_sorted_rows,
    sheet,
    read_supplied_table,
)


@pytest.fixture
def published(monkeypatch):
    """Record published table names, raising for any table in the recorder's ``failing`` set."""

    class PublishRecorder(list):
        failing = frozenset()

    recorder = PublishRecorder()
    original_publish = Warehouse._publish

    def record_publish(warehouse, name, *args):
        if name in recorder.failing:
            raise RuntimeError("stopped on purpose")
        df = original_publish(warehouse, name, *args)
        recorder.append(name)
        return df

    monkeypatch.setattr(Warehouse, "_publish", record_publish)
    return recorder


def test_accounting_run_recovers_from_failure_and_light_load_matches_full_load(
    spark, tmp_path, published
):
    source = get_data_dir("sf0.001")
    published.failing = {"fact_cash_lines"}
    with pytest.raises(RuntimeError, match="on purpose"):
        accounting_ingest_run(spark, source, str(tmp_path))
    dim_indices = [
        index for index, name in enumerate(published) if name.startswith("dim_")
    ]
    fact_indices = [
        index
        for index, name in enumerate(published)
        if name.startswith(("fact_", "silver_"))
    ]
    assert published.index("fx_spot") < min(dim_indices) and max(dim_indices) < min(
        fact_indices
    )

    published.failing = set()
    assert_matches_sql(
        accounting_ingest_run(spark, source, str(tmp_path), light=True),
        "accounting_ingest_run",
        source,
    )
    assert (
        not Warehouse(spark, str(tmp_path)).read("findings/missing_entities").isEmpty()
    )


@pytest.mark.parametrize(
    ("only", "table"),
    [("profit_loss", "silver_profit_loss"), ("payables", "aging_snapshots")],
)
def test_partial_accounting_run_writes_only_selected_table(
    spark, tmp_path, published, only, table
):
    result_df = accounting_ingest_run(
        spark, get_data_dir("sf0.001"), str(tmp_path), only=only
    )
    assert collect_sorted_rows(result_df.select("table_name").distinct()) == [(table,)]
    assert [
        name for name in published if not name.startswith(("fx_", "findings/", "log/"))
    ] == [table]


def test_new_file_changes_fingerprint(spark, tmp_path):
    source = landing(tmp_path)
    initial_fingerprint = fingerprint(spark, source, ["budget_rows"])
    assert fingerprint(spark, source, ["budget_rows"]) == initial_fingerprint
    write_landed_file(tmp_path, "budget_rows", [])
    assert fingerprint(spark, source, ["budget_rows"]) != initial_fingerprint


def test_cli_list_run_show_and_export_commands(spark, tmp_path, capsys):
    main(["list"])
    assert "income_statement" in capsys.readouterr().out
    main(
        [
            "run",
            "ledger_revalue",
            "--source",
            get_data_dir("sf0.001"),
            "--output",
            str(tmp_path),
            "--fx-rate",
            "1.25",
        ]
    )
    capsys.readouterr()
    main(["show", "ledger_revalue", "--output", str(tmp_path), "--rows", "1"])
    assert "1.250000" in capsys.readouterr().out
    main(
        [
            "export",
            "ledger_revalue",
            "--output",
            str(tmp_path),
            "--to",
            str(tmp_path / "csv"),
        ]
    )
    df = Warehouse(spark, str(tmp_path)).read("ledger_revalue")
    assert collect_sorted_rows(
        read_typed_csv(spark, str(tmp_path / "csv"), df.schema.toDDL())
    ) == collect_sorted_rows(df)
    with pytest.raises(SystemExit):
        main(["run", "unit_rollup", "--source", get_data_dir("sf0.001"), "--light"])


def test_cli_fail_on_exits_only_when_named_findings_exist(spark, tmp_path):
    command = [
        "run",
        "herd_shares",
        "--output",
        str(tmp_path / "out"),
        "--fail-on",
        "sites_without_shares",
        "--source",
    ]
    main([*command, get_data_dir("sf0.001")])
    with pytest.raises(SystemExit, match="sites_without_shares"):
        main(
            [
                *command,
                landing(tmp_path, business_rules=read_supplied_table("business_rules")),
            ]
        )

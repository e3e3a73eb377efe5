"""Test the full rebuild, the export, the published views and the CLI."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from grantbook.cli import main
from grantbook.feeds.queries import build_ledger
from grantbook.plain_sql import statement
from grantbook.plans import rebuild as rebuild_module
from grantbook.plans.export import export_warehouse
from grantbook.plans.queries import (
    export_result_sets,
    full_rebuild,
    full_rebuild_from_files,
    publish_sql_views,
)
from grantbook.plans.rebuild import rebuild_from_folder
from grantbook.reports.queries import commune_cards
from grantbook.reports.views import get_view_definitions
from grantbook.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.plain_readers import ReferenceFileReader
from tests.support import (
    assert_same_rows,
    entries,
    make_ledger_df,
    run_sql,
    run_reference_sql,
    stopped_at,
    to_sorted_tuples,
    write_tables,
)

RESULT_SETS = {
    "GLOBAL_STATS",
    "COMMUNES",
    "DETAIL",
    "PROJETS",
    "BENCHMARK",
    "DISP_STATS",
    "PORTEURS",
}


def read_export_text(folder: Path) -> str:
    return "".join(
        path.read_text(encoding="utf-8") for path in sorted(folder.glob("part-*"))
    )


def read_export_records(folder: Path) -> list[dict]:
    return [json.loads(line) for line in read_export_text(folder).split("\n") if line]


def read_export_lines_by_name(folder: Path) -> dict[str, list[str]]:
    return {
        path.name: sorted(read_export_text(path).split("\n"))
        for path in folder.iterdir()
    }


def write_landing_folder(
    data_dir: str, folder: Path, without_feed: str | None = None
) -> str:
    folder.mkdir()
    for lines in ReferenceFileReader(data_dir).files:
        if lines[0]["feed"] != without_feed:
            text = "".join(line["line_text"] + "\n" for line in lines)
            (folder / lines[0]["file_name"]).write_text(text, encoding="utf-8")
    return str(folder)


def test_rebuild_after_interruption_leaves_no_stale_data(
    spark, sample_dir, awkward_dir, tmp_path
):
    clean_dir = tmp_path / "clean"
    reused_dir = tmp_path / "reused"
    full_rebuild(spark, awkward_dir, str(clean_dir))
    full_rebuild(spark, sample_dir, str(reused_dir))
    with stopped_at(rebuild_module, "publish"):
        full_rebuild(spark, awkward_dir, str(reused_dir))
    (reused_dir / "ledger" / "part-half-written.parquet").write_text(
        "made-up remains of a stopped task"
    )
    reversed_dir = write_tables(
        tmp_path / "shuffled",
        **{name: rows[::-1] for name, rows in generate_edge_case_tables().items()},
    )

    assert_same_rows(
        full_rebuild(spark, reversed_dir, str(reused_dir)),
        run_reference_sql(awkward_dir, "full_rebuild"),
    )
    assert read_export_lines_by_name(
        reused_dir / "export"
    ) == read_export_lines_by_name(clean_dir / "export")
    assert_same_rows(
        spark.table("ledger"), run_reference_sql(awkward_dir, "build_ledger")
    )
    checks = {name: name for name in ("load_audit", "recode_audit", "context_coverage")}
    for check, query in {
        **checks,
        "source_totals": "verify_ledger",
        "spot_check": "lookup_commune",
    }.items():
        reference_sql = f"WITH funding_ledger AS ({statement('build_ledger')}) FROM ({statement(query)})"
        assert_same_rows(
            spark.read.parquet(str(reused_dir / "checks" / check)),
            run_sql(awkward_dir, reference_sql),
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_rebuild_from_files_matches_rebuild_from_parsed_records(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    parsed_dir = write_tables(
        tmp_path, **ReferenceFileReader(data_dir).as_input_tables()
    )
    assert_same_rows(
        full_rebuild_from_files(spark, data_dir),
        run_reference_sql(parsed_dir, "full_rebuild"),
    )
    assert_same_rows(
        spark.table("ledger"), run_reference_sql(parsed_dir, "build_ledger")
    )


def test_rebuild_from_folder_with_overrides_matches_rebuild_from_parsed_records(
    spark, sample_dir, tmp_path
):
    parsed_dir = write_tables(
        tmp_path / "tables", **ReferenceFileReader(sample_dir).as_input_tables()
    )
    landing_dir = write_landing_folder(sample_dir, tmp_path / "landing")
    build = rebuild_from_folder(
        landing_dir, Warehouse(spark, str(tmp_path / "warehouse"))
    )
    assert_same_rows(
        build.result_sets["COMMUNES"], run_reference_sql(parsed_dir, "full_rebuild")
    )
    assert_same_rows(
        build.tables["ledger"], run_reference_sql(parsed_dir, "build_ledger")
    )
    assert_same_rows(
        build.checks["malformed_lines"], ReferenceFileReader(sample_dir).malformed()
    )


def test_null_in_required_column_fails_build(spark, tmp_path):
    tables = generate_edge_case_tables()
    grant_without_scheme = {
        "exercice": "2024",
        "beneficiaire_dep": "13",
        "beneficiaire_code_insee": "13001",
    }
    tables["investment_grants"].append(grant_without_scheme)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(Exception, match="required column scheme is null"):
        build_ledger(spark, write_tables(tmp_path, **tables), warehouse.folder)
    with pytest.raises(FileNotFoundError):
        warehouse.read("ledger")

    warehouse.write("ledger", make_ledger_df(spark, {"title": "good"}))
    with pytest.raises(Exception, match="required column scheme is null"):
        build_ledger(spark, str(tmp_path), warehouse.folder)
    assert to_sorted_tuples(warehouse.read("ledger"), "title") == [("good",)]


def test_partial_context_raises_error_naming_missing_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, funding_ledger=entries({}), commune_zoning=[], commune_finance=[]
    )
    with pytest.raises(Exception, match="commune_income"):
        commune_cards(spark, data_dir)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.write_all(
        {
            "ledger": make_ledger_df(spark, {}),
            "zoning": make_ledger_df(spark, {}).select("commune_code"),
        }
    )
    with pytest.raises(FileNotFoundError, match="finance"):
        export_warehouse(warehouse)


def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    notes_path = tmp_path / "ledger" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep")
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path)).write("ledger", make_ledger_df(spark, {}))
    assert notes_path.read_text() == "keep"


def test_export_runs_without_context_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write(
        "ledger",
        make_ledger_df(spark, {"amount": "2.50", "beneficiary_name": " Ville A "}),
    )
    export_warehouse(warehouse)
    assert read_export_records(tmp_path / "export" / "COMMUNES") == [
        {
            "rank_no": 1,
            "commune_code": "13055",
            "commune_name": "Ville A",
            "department": "13",
            "projects": 1,
            "amount": 2,
            "project_cost": 0,
            "first_year": 2023,
            "last_year": 2023,
            "scheme_count": 1,
        }
    ]
    assert read_export_records(tmp_path / "export" / "BENCHMARK") == [
        {
            "department": "13",
            "schemes": {"DSIL": {"amount": 2, "commune_years": 1, "typical_amount": 2}},
        }
    ]


def test_published_views_match_reference_sql(spark, awkward_dir):
    first_result = to_sorted_tuples(publish_sql_views(spark, awkward_dir))
    assert to_sorted_tuples(publish_sql_views(spark, awkward_dir)) == first_result
    for name in get_view_definitions():
        assert_same_rows(
            spark.sql(f"SELECT * FROM {name}"), run_reference_sql(awkward_dir, name)
        )


def test_published_views_reflect_source_table_changes(spark, tmp_path):
    def get_medians():
        return to_sorted_tuples(spark.table("department_benchmark"), "median_amount")

    publish_sql_views(
        spark,
        write_tables(
            tmp_path,
            **{**generate_edge_case_tables(), "funding_ledger": entries({"amount": 1})},
        ),
    )
    assert get_medians() == [(1,)]
    write_tables(tmp_path, funding_ledger=entries({"amount": 999}))
    spark.sql("REFRESH TABLE ledger")
    assert get_medians() == [(500,)]
    make_ledger_df(spark, {"amount": 7}).createOrReplaceTempView("ledger")
    assert get_medians() == [(7,)]


def test_cli_end_to_end_from_ingest_to_search(spark, awkward_dir, tmp_path, capsys):
    def run_cli(*args):
        main(args)
        return capsys.readouterr().out

    landing_dir = write_landing_folder(
        awkward_dir, tmp_path / "landing", without_feed="overrides"
    )
    store_dir = str(tmp_path / "store")
    warehouse_args = ("--warehouse", str(tmp_path / "warehouse"))
    assert "Files loaded: 11" in run_cli(
        "ingest", "--files", landing_dir, "--store", store_dir
    )
    assert "Files loaded: 0" in run_cli(
        "ingest", "--files", landing_dir, "--store", store_dir
    )
    assert "investment_2024_2.csv" in run_cli(
        "rebuild", "--store", store_dir, "--departments", "13", "75", *warehouse_args
    )
    export_from_store = read_export_lines_by_name(tmp_path / "warehouse" / "export")
    run_cli(
        "rebuild",
        "--files",
        landing_dir,
        "--no-multi-line",
        "--departments",
        "13",
        "75",
        *warehouse_args,
    )
    assert (
        read_export_lines_by_name(tmp_path / "warehouse" / "export")
        == export_from_store
    )
    assert "[13, 75]" in run_cli(
        "sql",
        "SELECT sort_array(collect_set(department)) FROM commune_context",
        *warehouse_args,
    )
    assert "Saint-Éloi" in run_cli(
        "search", "beneficiaries", "SAINT-ELOI", *warehouse_args
    )
    assert "75056" in run_cli(
        "search", "communes", "750", "--department", "75", *warehouse_args
    )
    assert "missing_name" in run_cli(
        "query", "ledger_consistency_checks", "--rows", "9999", *warehouse_args
    )
    assert "75056" in run_cli(
        "query", "commune_sheet", "--param", "commune_codes=75056", *warehouse_args
    )
    name = spark.sql(
        "SELECT min(beneficiary_name) FROM ledger WHERE beneficiary_name LIKE '%Saint-Éloi'"
    ).first()[0]
    assert name in run_cli(
        "query",
        "beneficiary_sheet",
        "--param",
        f"names={json.dumps([name])}",
        *warehouse_args,
    )
    assert "75056" in run_cli(
        "query",
        "search_communes",
        "--param",
        'requests=[{"text": "750"}]',
        *warehouse_args,
    )
    assert "first_year" in run_cli("query", "global_stats", "--tables", awkward_dir)
    assert "stream_ledger_ingest" in run_cli("list")

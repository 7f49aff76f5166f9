"""End-to-end tests for the command-line interface."""

import pytest

from deedbook.cli import main
from deedbook.entities import CORRECTION, NOTE, SALES
from deedbook.operators.constraints import ConstraintError
from tests.samples import make_delivery
from tests.support import create_df, collect_sorted_tuples
from tests.workbook_builder import workbook


def test_daily_workflow_end_to_end(spark, warehouse, small_data_dir, tmp_path, capsys):
    (uploads_dir := tmp_path / "uploads").mkdir()
    sheet = [
        ["Id", "Lead Id", "Property Type Id", "Unit Location"],
        [1, 5, 2, "the  palm-hills_twr"],
    ]
    (uploads_dir / "sales.xlsx").write_bytes(workbook({SALES.sheet: sheet}))

    main(["ingest", warehouse.root, "sales", str(uploads_dir)])
    main(
        [
            "adopt",
            warehouse.root,
            "leads_landing",
            f"{small_data_dir}/leads_landing.parquet",
        ]
    )
    main(
        [
            "daily-run",
            warehouse.root,
            "--model",
            "deedbook.models:trim_and_lower",
            "--reclaim",
        ]
    )
    main(
        [
            "sql",
            warehouse.root,
            "SELECT unit_location FROM current_sales",
            "--output",
            str(tmp_path / "answer"),
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "answer"))) == [
        ("Palm Hills Tower",)
    ]

    main(
        [
            "publish",
            warehouse.root,
            "from_the_command_line",
            str(tmp_path / "published"),
        ]
    )
    assert spark.table("from_the_command_line.current_sales").count() == 1
    main(["roll-back", warehouse.root, "2020-01-01"])
    assert warehouse.history(SALES).read().isEmpty()

    capsys.readouterr()
    main(["truncate", warehouse.root, "sales_history"])
    assert "emptied" in capsys.readouterr().out


def test_adopt_rejects_history_with_constraint_violations(spark, warehouse, tmp_path):
    create_df(spark, [{"id": 1}, {"id": 1}], SALES.history_schema).write.parquet(
        str(tmp_path / "rows")
    )
    with pytest.raises(ConstraintError, match=r"not_null\(lead_id\).*unique\(id\)"):
        main(["adopt", warehouse.root, "sales_history", str(tmp_path / "rows")])
    assert not warehouse.history(SALES).exists()


def test_land_sheets_and_catalog_load_populate_catalog(spark, warehouse, tmp_path):
    catalog_args = ["commanded", str(tmp_path / "catalog")]
    sheets_path = str(tmp_path / "sheets")
    create_df(
        spark,
        [(1, 1, ["id"]), (1, 2, ["7"])],
        "sheet_id long, row_no long, cells array<string>",
    ).write.save(sheets_path)
    main(["land-sheets", *catalog_args, sheets_path])
    warehouse.landing(SALES).replace(make_delivery(spark, SALES, 1, {"id": 7}))
    main(["publish", warehouse.root, *catalog_args])
    main(["catalog-load", warehouse.root, *catalog_args, "sales"])
    assert collect_sorted_tuples(
        spark.sql(
            "SELECT id FROM commanded.sheet_1 JOIN commanded.current_sales USING (id)"
        )
    ) == [(7,)]


def test_unknown_query_exits_and_lists_valid_names(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nonsense", "anywhere"])
    assert "lead_to_sale_summary" in capsys.readouterr().err


def test_missing_warehouse_raises_file_not_found(warehouse):
    with pytest.raises(FileNotFoundError):
        main(["sql", warehouse.root, "SELECT * FROM current_leads"])


def test_cache_maintenance_commands(warehouse, tmp_path, capsys):
    (log_dir := tmp_path / "log").mkdir()
    (log_dir / "1.csv").write_text(f"{NOTE},{CORRECTION}\nnoon,midday\nnoon,12 PM\n")
    main(["import-cache", warehouse.root, str(log_dir)])
    main(["compact", warehouse.root, "cache"])
    main(["export-cache", warehouse.root, str(tmp_path / "export")])
    main(["import-cache", warehouse.root, str(tmp_path / "export")])
    main(
        ["rebuild-cache", warehouse.root, "new_cache", "--model", "builtins:str.upper"]
    )
    main(["recorrect", warehouse.root])
    assert collect_sorted_tuples(warehouse.cache.read(), NOTE, CORRECTION) == [
        ("noon", "12 PM")
    ]
    assert collect_sorted_tuples(
        warehouse.table("new_cache").read(), NOTE, CORRECTION
    ) == [("noon", "NOON")]

    capsys.readouterr()
    main(["unused-folders", warehouse.root])
    unused_folders = capsys.readouterr().out.split()
    assert (
        len(
            [
                folder
                for folder in unused_folders
                if folder.startswith(f"{warehouse.cache.path}/")
            ]
        )
        == 2
    )
    assert not set(unused_folders) & set(warehouse.cache.pointer().folders.values())

"""Test batch jobs on a folder of synthetic workbooks, one of which is intentionally truncated."""

import gzip
import hashlib
import json
from pathlib import Path

import pytest

from tests.compare import assert_rows_equal
from tests.samples import (
    cash_workbook,
    line,
    sales_workbook,
    make_ticket,
    write_uploads_with_edge_case_names,
)
from tillhouse.jobs import curate, quarantine
from tillhouse.operators.enrichment import enrich_lines
from tillhouse.operators.menu import product_summary
from tillhouse.operators.validation import filter_valid_lines, filter_valid_tickets
from tillhouse.queries import ingest, jobs
from tillhouse.schemas import LINE_SHEET
from tillhouse.sources import catalog, uploads

SALES_WORKBOOK = sales_workbook(
    [
        make_ticket(1, correo="ana@x.example"),
        make_ticket(2, "500", "sin fecha"),
        make_ticket(3, "anulado"),
    ],
    [line("Té", "600", id="01"), line("Té", "400", id="1"), line("Ley Redondeo", "-3")],
    [{"item": "Té", "cantidad": "2", "total": "1000"}],
)
CASH_WORKBOOK = cash_workbook(
    [{"item": 'QUESO "X", 1 KG', "total": "70"}, {"item": "GAS", "total": "n/a"}]
)
EXPECTED_STAGED_COUNTS = {
    "transactions": 4,
    "items": 4,
    "items_count": 2,
    "cashflow": 2,
}


@pytest.fixture
def source(tmp_path):
    upload_dir = tmp_path / "uploads"
    (upload_dir / "sur").mkdir(parents=True)
    (upload_dir / "ventas.xlsx").write_bytes(SALES_WORKBOOK)
    (upload_dir / "sur" / "ventas.xlsx").write_bytes(SALES_WORKBOOK)
    (upload_dir / "flujo_caja_abril.xlsx").write_bytes(CASH_WORKBOOK)
    (upload_dir / "cortado.xlsx").write_bytes(SALES_WORKBOOK[:200])
    (upload_dir / "notas.txt").write_text("not a workbook")
    return str(upload_dir)


def list_data_files(folder):
    return set(Path(folder).rglob("part-*"))


def test_upload_glob_includes_files_spark_would_skip(spark, tmp_path):
    write_uploads_with_edge_case_names(tmp_path / "in")
    upload_rows = uploads.read_uploads(
        spark, f"{tmp_path}/in/*o.xlsx", str(tmp_path)
    ).collect()
    names = sorted(Path(row.file_name).stem for row in upload_rows)
    assert names == ["_marzo", "enero", "vacio"]


def test_workbook_jobs_match_scanned_sheets(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    lines_df = filter_valid_lines(ingest.scan_workbooks(spark, data_dir, LINE_SHEET))
    assert_rows_equal(
        jobs.job_end_to_end(spark, data_dir), product_summary(enrich_lines(lines_df))
    )
    tickets_df = ingest.scan_workbooks(spark, data_dir)
    totals = [row.total for row in filter_valid_tickets(tickets_df).collect()]
    staging_summary = jobs.job_stage(spark, data_dir).collect()
    assert (
        "transactions",
        tickets_df.count(),
        len(totals),
        sum(totals),
    ) in staging_summary


def test_staged_csv_tickets_match_valid_scanned_tickets(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected_df = filter_valid_tickets(ingest.scan_csv(spark, data_dir)).drop(
        "file_id", "id"
    )
    assert_rows_equal(jobs.job_stage_csv(spark, data_dir).drop("id"), expected_df)

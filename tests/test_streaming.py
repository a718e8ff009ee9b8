"""Test streaming jobs across micro-batches, restarts and batch replays."""

import datetime
import hashlib
import re
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.samples import (
    to_arrow_table,
    cash_workbook,
    line,
    make_resend,
    sales_workbook,
    make_ticket,
    write_uploads_with_edge_case_names,
)
from tillhouse import cli
from tillhouse.jobs.quarantine import REJECTED_LINES
from tillhouse.operators.validation import filter_valid_tickets
from tillhouse.queries import ingest, streams
from tillhouse.queries.inputs import unique_database_name
from tillhouse.schemas import DAILY, ITEMS, PRODUCTS, TRANSACTIONS, to_ddl
from tillhouse.sources import catalog
from tillhouse.sources.exports import EXPORT_TABLES, export_path
from tillhouse.sources.zone import Zone
from tillhouse.streaming import facts, feeds, matching, summaries, workbooks
from tillhouse.streaming.sinks import BatchHistory


class StreamReplayHarness:
    """Writes input rows and runs a job, replaying each batch to simulate a crash before commit."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.turn = 0
        self.zone = Zone(spark, str(folder / "zone"), "bigint")

    def land(self, job, **tables):
        self.turn += 1
        for table, rows in tables.items():
            (self.folder / table).mkdir(exist_ok=True)
            pq.write_table(
                to_arrow_table(table, rows),
                self.folder / table / f"{self.turn}.parquet",
            )
        input_streams = [
            feeds.read_parquet_stream(
                self.spark, str(self.folder / table), to_ddl(EXPORT_TABLES[table])
            )
            for table in tables
        ]
        initial_query = job(*input_streams, self.zone)
        initial_query.awaitTermination()
        delete_last_commit(self.zone, job)
        job(*input_streams, self.zone).awaitTermination()
        return initial_query


def delete_last_commit(zone, job):
    commits_dir = Path(zone.root, "_checkpoints", job.__name__, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink()


@pytest.fixture
def run(spark, tmp_path):
    return StreamReplayHarness(spark, tmp_path)


def test_duplicate_lines_are_kept_and_invalid_lines_are_quarantined(
    spark, run, tmp_path
):
    rows = [line(), line(), line(at=None), line(precio="x")]
    run.land(facts.curate_lines, pos_lines=rows)
    run.land(facts.curate_lines, pos_lines=rows[:1])
    assert_rows_equal(run.zone.read(ITEMS).select("month"), [(4,), (4,), (4,), (None,)])
    quarantine = Zone(spark, str(tmp_path / "quarantine"))
    cli.main(["stream", "rejects", quarantine.root, str(tmp_path / "pos_lines")])
    rejected_df = quarantine.read(REJECTED_LINES).select("id", "precio", "reason")
    assert_rows_equal(rejected_df, [("1", "x", "bad_price")])


def test_late_arriving_ticket_updates_summary_for_its_event_date(run):
    run.land(
        summaries.summarise_days,
        pos_tickets=[make_ticket(1, "10", "01/01/2020"), make_ticket(2)],
    )
    assert run.zone.read(DAILY).count() == 2
    run.land(
        summaries.summarise_days, pos_tickets=[make_ticket(None, "30", "01/01/2020")]
    )
    daily_df = run.zone.read(DAILY).select(
        "year", "ingresos", "transacciones", "ticket_promedio"
    )
    assert_rows_equal(daily_df, [(2020, 40, 1, 20.0), (2024, 1000, 1, 1000.0)])


def test_ticket_counts_once_across_batches_and_absent_products_are_reclassified(run):
    run.land(summaries.summarise_products, pos_lines=[line("Té"), line("Pan")])
    run.land(
        summaries.summarise_products,
        pos_lines=[line("Té", "4000"), line("Té", id=None)],
    )
    products_df = run.zone.read(PRODUCTS).select(
        "cantidad", "n_transacciones", "clasificacion_menu"
    )
    assert_rows_equal(products_df, [(3, 1, "Estrella"), (1, 1, "Perro")])


def test_each_ticket_is_counted_in_four_sliding_windows(run):
    run.land(
        summaries.slide_revenue,
        pos_tickets=[make_ticket(at="08/09/2024 00:15"), make_ticket(at=None)],
    )
    run.land(summaries.slide_revenue, pos_tickets=[make_ticket(at="08/09/2024 00:14")])
    windows = run.zone.read(summaries.REVENUE_WINDOWS).orderBy("window_start").collect()
    assert windows[0].window_start == datetime.datetime(2024, 9, 7, 23, 15)
    assert [window.transacciones for window in windows] == [1, 2, 2, 2, 1]


def test_tickets_are_deduplicated_across_restarts(run):
    run.land(
        facts.dedupe_tickets, pos_tickets=[make_ticket(1)] * 3 + [make_ticket(None)] * 2
    )
    second_batch = [
        make_ticket(1),
        make_ticket(1, "1000.0"),
        make_ticket(1, mesa=""),
        make_ticket(None),
    ]
    run.land(facts.dedupe_tickets, pos_tickets=second_batch)
    assert Counter(row.id for row in run.zone.read(TRANSACTIONS).collect()) == {
        1: 3,
        None: 3,
    }
    database = unique_database_name()
    catalog.register(run.zone, database, [TRANSACTIONS])
    assert catalog.named_table(run.spark, database, TRANSACTIONS).count() == 6


def test_input_streams_are_read_once(run):
    tickets_query = run.land(
        facts.dedupe_tickets,
        pos_tickets=[make_ticket(1), make_ticket(1), make_ticket(None)],
    )
    lines_query = run.land(summaries.summarise_products, pos_lines=[line()] * 3)
    assert [
        query.lastProgress.numInputRows for query in (tickets_query, lines_query)
    ] == [3, 3]


def test_tickets_with_string_ids_count_once_across_batches(run):
    run.zone = Zone(run.spark, run.zone.root)
    for ids in ([1, 1, 70_000], [1, 2, None]):
        run.land(summaries.summarise_products, pos_lines=[line(id=id) for id in ids])
    assert_rows_equal(
        run.zone.read(PRODUCTS).select("cantidad", "n_transacciones"), [(6, 3)]
    )


def test_upsert_does_not_overwrite_voided_ticket_with_older_version(run):
    initial_resends = [
        make_resend(1, 5, make_ticket(1, "anulado")),
        make_resend(2, 0, make_ticket(2, "20")),
    ]
    run.land(
        facts.upsert_resends,
        pos_ticket_resends=[*initial_resends, make_resend(3, 0, make_ticket(3, "30"))],
    )
    later_resends = [
        make_resend(4, 1, make_ticket(1, "10")),
        make_resend(5, 2000, make_ticket(2, "-1")),
    ]
    run.land(facts.upsert_resends, pos_ticket_resends=later_resends)
    stored_df = run.zone.read(facts.LATEST_RESENDS)
    latest_df = stored_df.select("id", "resend_id", "is_valid", "total", "resends")
    assert_rows_equal(
        latest_df, [(1, 1, False, None, 2), (2, 5, False, -1, 2), (3, 3, True, 30, 1)]
    )


def test_stream_join_matches_rows_in_either_arrival_order(run):
    job = matching.match_lines
    run.land(
        job,
        pos_tickets=[make_ticket(1, "10")],
        pos_lines=[line("Té", id=1), line("Pan", id=2)],
    )
    run.land(job, pos_tickets=[], pos_lines=[])
    late_lines = [line("Jugo", id=1), line("Sopa", id=1, at="08/04/2024 12:01")]
    run.land(job, pos_tickets=[make_ticket(2, "20")] * 2, pos_lines=late_lines)
    paid_df = run.zone.read(matching.PAID_LINES).select("producto", "ticket_total")
    assert_rows_equal(paid_df, [("Té", 10), ("Jugo", 10), ("Pan", 20), ("Pan", 20)])


@pytest.mark.usefixtures("as_if_large")
def test_stream_join_splits_hot_key_across_tasks(run):
    def make_skewed_ids(count):
        return [0 if n % 3 == 0 else n for n in range(count)]

    tickets = [make_ticket(id) for id in make_skewed_ids(1200)]
    lines = [line(id=id) for id in make_skewed_ids(2400)]
    run.land(matching.match_lines, pos_tickets=tickets, pos_lines=lines)
    files = Path(run.zone.path(matching.PAID_LINES)).rglob("part-*")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == 400 * 800 + 800 and max(row_counts) < 0.35 * sum(
        row_counts
    )


def test_batch_history_prunes_unrelated_week_partitions(spark, run, capsys):
    april_ticket = make_ticket(1)
    may_ticket = make_ticket(2, at="08/05/2024 12:00")
    run.land(
        matching.match_lines,
        pos_tickets=[april_ticket, may_ticket, make_ticket(3, at=None)],
        pos_lines=[],
    )
    arrivals_df = run.zone.read(matching.ARRIVALS)
    history_df = BatchHistory(run.zone, matching.ARRIVALS).before(
        1, arrivals_df.filter("id = 2")
    )
    history_df.explain("formatted")
    assert re.search(r"PartitionFilters: \[.*part#", capsys.readouterr().out)
    assert (
        arrivals_df.count() == 2
        and len(history_df.inputFiles()) == 1
        and history_df.first().id == 2
    )


def test_stream_archives_all_files_regardless_of_name(spark, tmp_path):
    upload_dir = tmp_path / "the uploads"
    zone = Zone(spark, str(tmp_path / "zone"))
    files = write_uploads_with_edge_case_names(upload_dir)
    for _ in range(2):
        cli.main(["watch", str(upload_dir), zone.root])
    archived_df = zone.read(workbooks.RECEIVED_UPLOADS).select("file_name", "content")
    assert_rows_equal(
        archived_df,
        [(f"file:{upload_dir}/{name}", content) for name, content in files.items()],
    )
    assert sorted(
        row.id for row in zone.read(workbooks.STAGED_TICKETS).collect()
    ) == list("12345")
    for list_uploads, name in (workbooks.unsound_uploads, "vacio"), (
        workbooks.other_uploads,
        "gastos",
    ):
        assert {Path(row.file_name).stem for row in list_uploads(zone).collect()} == {
            name
        }


def test_each_distinct_workbook_is_staged_once(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    zone = Zone(spark, str(tmp_path / "zone"))
    upload_dir.mkdir()
    april_workbook = sales_workbook([make_ticket()] * 2, [line()])
    empty_workbook = sales_workbook()

    def stage_pending_uploads():
        workbooks.stage_folder(str(upload_dir), zone).awaitTermination()

    (upload_dir / "abril.xlsx").write_bytes(april_workbook)
    (upload_dir / "cortado.xlsx").write_bytes(
        april_workbook[:99]
    )  # Intentionally truncated.
    (upload_dir / "caja.xlsx").write_bytes(cash_workbook())
    stage_pending_uploads()
    shutil.copy(upload_dir / "abril.xlsx", upload_dir / "abril (1).xlsx")
    for name in ("vacío.xlsx", "vacío (1).xlsx"):
        (upload_dir / name).write_bytes(empty_workbook)
    stage_pending_uploads()
    delete_last_commit(zone, workbooks.stage_arrivals)
    stage_pending_uploads()

    digests = [
        hashlib.sha256(content).hexdigest()
        for content in (april_workbook, empty_workbook)
    ]
    expected = [(digests[0], 2, 2, 2000, 1), (digests[1], 2, 0, 0, 0)]
    assert_rows_equal(workbooks.summarize_staged_files(zone), expected)
    invalid_uploads = workbooks.unsound_uploads(zone).collect()
    reported = {(Path(row.file_name).name, row.reason) for row in invalid_uploads}
    assert reported == {("cortado.xlsx", "unreadable")}


def test_streamed_sample_workbooks_match_batch_scan(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    layout = ingest.workbook_layout_check(spark, data_dir).collect()
    invalid_file_ids = {row.file_id for row in layout if row.status != "ok"}
    tickets = filter_valid_tickets(ingest.scan_workbooks(spark, data_dir)).collect()
    totals_by_digest = {}
    for file in pq.read_table(export_path(data_dir, "pos_workbooks")).to_pylist():
        if file["kind"] != "caja" and file["file_id"] not in invalid_file_ids:
            totals = [row.total for row in tickets if row.file_id == file["file_id"]]
            totals_by_digest.setdefault(
                hashlib.sha256(file["content"]).hexdigest(), []
            ).append(totals)
    expected = [
        (digest, len(copies), len(copies[0]), sum(copies[0]))
        for digest, copies in totals_by_digest.items()
    ]
    assert_rows_equal(
        streams.stream_stage_workbooks(spark, data_dir).drop("valid_items"), expected
    )

"""Test CSV tables and uploads on synthetic text with quotes, newlines and control characters."""

import csv
import io
import itertools
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_rows_equal
from tests.samples import frame, upload
from tillhouse.operators.profiling import infer_types
from tillhouse.queries import ingest
from tillhouse.schemas import TICKET_COLUMNS, string_schema
from tillhouse.sources import csv_uploads
from tillhouse.sources.csv_tables import read_csv, write_csv
from tillhouse.sources.exports import export_path, read_export

EDGE_CASE_TEXTS = [
    "".join(characters)
    for length in range(4)
    for characters in itertools.product('a",\n\r \\#\x00\ufeff', repeat=length)
]
EDGE_CASE_ROWS = list(zip(EDGE_CASE_TEXTS, reversed(EDGE_CASE_TEXTS), strict=True))


def parse_with_stdlib(content, num_fields):
    """Parse with Python's ``csv`` module and return the data records with ``num_fields`` fields."""
    records = filter(
        None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    )
    return [
        [None if field in csv_uploads.MISSING_MARKERS else field for field in record]
        for record in list(records)[1:]
        if len(record) == num_fields
    ]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (None, None), ("a", "b"), ("NA", "null")]
    assert write_csv(
        spark.createDataFrame(rows, "a string, b string"), str(tmp_path)
    ) == len(rows)
    expected = [(a or None, b or None) for a, b in rows]
    assert_rows_equal(read_csv(spark, str(tmp_path), string_schema("ab")), expected)


def test_written_csv_is_readable_by_stdlib(spark, tmp_path):
    rows = [('say "hi", twice\n', " x "), ("a\rb", "\\")]
    write_csv(
        spark.createDataFrame(rows).coalesce(1), str(tmp_path), ["Ítem", "N° de notas"]
    )
    with next(tmp_path.glob("*.csv")).open(newline="", encoding="utf-8") as file:
        assert list(map(tuple, csv.reader(file))) == [("Ítem", "N° de notas"), *rows]


def test_read_csv_infers_schema_and_fails_on_type_mismatch(spark, tmp_path):
    write_csv(spark.createDataFrame([(1, "x")], "n int, s string"), str(tmp_path))
    assert read_csv(spark, str(tmp_path)).dtypes == [("n", "int"), ("s", "string")]
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_csv(spark, str(tmp_path), {"n": "int", "s": "int"}).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_upload_parsing_matches_stdlib(spark, line_end, quoting):
    buffer = io.StringIO()
    records = [("a", "b"), *EDGE_CASE_ROWS, ("N/A", " NA")]
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(records)
    content = (line_end + buffer.getvalue().removesuffix(line_end)).encode("utf-8-sig")
    files_df = frame(spark, "pos_csv_files", [upload(1, content)])
    assert_rows_equal(
        csv_uploads.parse_text_records(files_df, "ab").drop("file_id"),
        parse_with_stdlib(content, 2),
    )


def test_malformed_records_are_quarantined_with_file_name(spark):
    content = b'a,b\n1,2\n\nshort\n"x\ny",2,3\n12" pizza,a\n,\n1,2,\n'
    uploads = [upload(1, content, "one.csv"), upload(2, b"a,b"), upload(3, b"")]
    files_df = frame(spark, "pos_csv_files", uploads)
    assert_rows_equal(
        csv_uploads.parse_text_records(files_df, "ab"),
        [(1, "1", "2"), (1, '12" pizza', "a"), (1, None, None)],
    )
    assert_rows_equal(
        csv_uploads.find_malformed_records(files_df, "ab").drop("file_id"),
        [("one.csv", 2, "short"), ("one.csv", 3, '"x\ny",2,3'), ("one.csv", 6, "1,2,")],
    )


def test_parses_long_fields_and_quarantines_too_wide_or_unterminated_records(spark):
    long_text = '"a",\n' * 30_000
    commas = "," * 30_000
    content = "\n".join(
        ["a,b", commas, '1,"' + long_text.replace('"', '""') + '"', '"open,1']
    )
    files_df = frame(spark, "pos_csv_files", [upload(1, content.encode())])
    assert_rows_equal(
        csv_uploads.parse_text_records(files_df, "ab"), [(1, "1", long_text)]
    )
    malformed_df = csv_uploads.find_malformed_records(files_df, "ab").select("record")
    assert_rows_equal(malformed_df, [(commas,), ('"open,1',)])


def test_large_file_among_small_files_is_split_across_partitions(spark):
    contents = [b"a,b\n" + b"1,2\n" * 5000, *[b"a,b\n3,4"] * 200]
    files_df = frame(
        spark, "pos_csv_files", itertools.starmap(upload, enumerate(contents))
    )
    repartitioned_df = files_df.repartition(5 * spark.sparkContext.defaultParallelism)
    counts_df = (
        csv_uploads.parse_text_records(repartitioned_df, "ab")
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 5200 and max(partition_sizes) < 1500
    assert csv_uploads.parse_text_records(files_df.limit(0), "ab").isEmpty()


def test_invalid_id_or_total_becomes_null_without_dropping_ticket(spark):
    def make_record(id, total):
        return ",".join(
            {"id": id, "total": total}.get(name, "") for name in TICKET_COLUMNS
        )

    records = [
        "header",
        make_record("7", "4.500"),
        make_record("x", "$1"),
        make_record("9" * 20, ""),
    ]
    files_df = frame(spark, "pos_csv_files", [upload(1, "\n".join(records).encode())])
    typed_df = csv_uploads.parse_ticket_records(files_df).select("id", "total")
    assert_rows_equal(typed_df, [(7, Decimal("4.50")), (None, None), (None, None)])


def test_type_inference_requires_all_non_null_values_to_match(spark):
    rows = [
        ("1", "1", "1", None),
        ("-22", "2.5", "x", None),
        (None, " 3", "9" * 17, None),
    ]
    records_df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    assert_rows_equal(
        infer_types(records_df, "abcd"),
        [
            (1, "a", 2, 2, 2, "bigint"),
            (2, "b", 3, 1, 3, "decimal"),
            (3, "c", 3, 1, 1, "string"),
            (4, "d", 0, 0, 0, "string"),
        ],
    )


def test_sample_uploads_match_stdlib_parsing(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    expected = [
        (file["file_id"], *record)
        for file in pq.read_table(export_path(data_dir, "pos_csv_files")).to_pylist()
        for record in parse_with_stdlib(file["content"], len(TICKET_COLUMNS))
    ]
    assert_rows_equal(
        csv_uploads.parse_text_records(read_export(spark, data_dir, "pos_csv_files")),
        expected,
    )
    assert ingest.scan_csv(spark, data_dir).count() == len(expected)
    for column in ingest.infer_csv_types(spark, data_dir).collect():
        values = [
            row[column.position] for row in expected if row[column.position] is not None
        ]
        integer_count = sum(
            bool(re.fullmatch(r"[+-]?[0-9]{1,16}", value)) for value in values
        )
        assert (column.present, column.integers) == (len(values), integer_count)

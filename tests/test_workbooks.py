"""Test the workbook scan on synthetic files, some of which are intentionally corrupted."""

import html
import io
import re
import zipfile

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.samples import (
    cash_workbook,
    frame,
    line,
    build_workbook,
    sales_workbook,
    sheet_xml,
    make_ticket,
    upload,
)
from tillhouse.queries import ingest
from tillhouse.schemas import (
    CASH_SHEETS,
    EXPENSE_SHEET,
    LINE_SHEET,
    SALES_SHEETS,
    TICKET_SHEET,
    Sheet,
)
from tillhouse.sources.exports import export_path
from tillhouse.sources.workbooks import check_layout, open_workbooks

EMPTY_SHEETS = {sheet.name: sheet_xml(sheet.columns) for sheet in SALES_SHEETS}
SHEETS_WITH_TICKET = EMPTY_SHEETS | {
    "Transacciones": sheet_xml(TICKET_SHEET.columns, [make_ticket()])
}


def files(spark, *uploads):
    return frame(spark, "pos_workbooks", uploads).select("file_id", "kind", "content")


def test_cell_text_is_preserved_across_storage_types(spark):
    shared_strings = (
        '<si><t xml:space="preserve"> a &amp; b\n</t></si>'
        "<si><r><rPr><b/></rPr><t>ri</t></r><r><t>ch</t></r><rPh><t>guide</t></rPh></si>"
        "<si><t/></si>"
        "<si><t>x_x000D_y _x005F_x000D_ _xD83D__xDE42_</t></si>"
    )
    rows_xml = """
        <row r="2"><c r="B2" t="s"><v>1</v></c><c r="C2" t="s"><v>2</v></c></row>
        <row r="3"><c r="A3" t="s"><v>0</v></c><c r="B3"><v>4500</v></c></row>
        <row r="4"><c r="A4"/><c r="B4"><v>1.50E+3</v></c></row>
        <row r="5"><c r="A5" t="s"><v>2</v></c><c r="AA5"><v>9</v></c></row>
        <row r="9"><c t="s"><v>1</v></c><c t="str"><f>A1</f><v>formula</v></c><c><v>9</v></c></row>
        <row><c r="A10" t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c></row>
        <row><c r="A11" t="s"><v>3</v></c></row>"""
    content = build_workbook({"Notas": "", "Item egresos": rows_xml}, shared_strings)
    workbooks = open_workbooks(files(spark, upload(1, content, kind="caja")))
    assert_rows_equal(
        workbooks.rows(EXPENSE_SHEET),
        [
            (1, 3, " a & b\n", "4500"),
            (1, 4, None, "1.50E+3"),
            (1, 9, "rich", "formula"),
            (1, 10, "inline", None),
            (1, 11, "x\ry _x000D_ 🙂", None),
        ],
    )
    assert_rows_equal(workbooks.layout(), [(1, "Item egresos", "ok", 2, 5)])


def test_invalid_workbooks_are_reported_and_yield_no_rows(spark):
    valid_workbook = sales_workbook([make_ticket(), make_ticket()], [line()])
    misnamed_sheets = {
        name.replace("conteo", "Conteo"): xml
        for name, xml in SHEETS_WITH_TICKET.items()
    }
    unclosed_row_xml = sheet_xml(LINE_SHEET.columns, [line()] * 500) + "<row>"
    uploads_df = files(
        spark,
        upload(1, valid_workbook),
        upload(2, valid_workbook[:-40]),
        upload(
            3,
            build_workbook(
                SHEETS_WITH_TICKET | {"Items": sheet_xml("abc", [{"a": 1}])}
            ),
        ),
        upload(4, build_workbook(misnamed_sheets)),
        upload(5, build_workbook(SHEETS_WITH_TICKET | {"Items": unclosed_row_xml})),
        upload(6, valid_workbook, kind="caja"),
        upload(7, build_workbook(SHEETS_WITH_TICKET | {"Items": ""})),
        upload(8, cash_workbook(), kind="caja"),
        upload(9, b"", kind="caja"),
    )
    workbooks = open_workbooks(uploads_df, [TICKET_SHEET])
    assert_rows_equal(
        workbooks.rows(TICKET_SHEET).select("file_id", "sheet_row"), [(1, 3), (1, 4)]
    )
    expected_problems = [
        *(
            (file_id, name, "unreadable", None)
            for file_id in (2, 5)
            for name in EMPTY_SHEETS
        ),
        (3, "Items", "wrong_width", 3),
        (4, "Items conteo", "missing_sheet", None),
        (6, "Item egresos", "missing_sheet", None),
        (7, "Items", "wrong_width", 0),
        (9, "Item egresos", "unreadable", None),
    ]
    assert_rows_equal(workbooks.problems(), expected_problems)
    layout_df = check_layout(uploads_df)
    assert_rows_equal(
        layout_df.filter("status != 'ok'").drop("data_rows"), expected_problems
    )
    assert_rows_equal(
        layout_df.filter("file_id = 3").select("data_rows"), [(1,), (1,), (0,)]
    )


def test_reads_custom_sheet_with_custom_column_names(spark):
    notes_sheet = Sheet("Notas", "notes", ("who", "what"), ("who", "what"))
    notes_workbook = build_workbook(
        EMPTY_SHEETS | {"Notas": sheet_xml("ab", [{"a": "x", "b": "y"}] * 5000)}
    )
    workbooks = open_workbooks(
        files(spark, upload(1, notes_workbook), upload(2, sales_workbook())),
        [notes_sheet],
    )
    assert_rows_equal(
        workbooks.rows(notes_sheet),
        [(1, row_number, "x", "y") for row_number in range(3, 5003)],
    )
    assert_rows_equal(workbooks.problems(), [(2, "Notas", "missing_sheet", None)])


def read_cells_with_regex(content):
    """Return each sheet's cells by row and column, using regexes instead of an XML parser."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }

    def extract_text(xml):
        return html.unescape(re.sub("<[^>]*>", "", xml))

    shared_strings = re.findall(
        "(?s)<si>(.*?)</si>", parts.get("sharedStrings.xml", "")
    )
    targets = dict(
        re.findall('Id="(.*?)".*?Target="(.*?)"', parts["_rels/workbook.xml.rels"])
    )
    sheets = {}
    for name, rel_id in re.findall(
        '<sheet name="(.*?)".*?r:id="(.*?)"', parts["workbook.xml"]
    ):
        rows = sheets[name] = {}
        pattern = r'(?s)<c r="(A?)([A-Z])(\d+)"(?: t="(\w+)")?>(.*?)</c>'
        for col_prefix, col_letter, row_number, cell_type, xml in re.findall(
            pattern, parts[targets[rel_id]]
        ):
            if value := extract_text(
                shared_strings[int(extract_text(xml))] if cell_type == "s" else xml
            ):
                rows.setdefault(int(row_number), {})[
                    26 * len(col_prefix) + ord(col_letter) - 64
                ] = value
    return sheets


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sample_workbook_scan_matches_regex_parser(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    expected_layout, expected_tickets = [], []
    for file in pq.read_table(export_path(data_dir, "pos_workbooks")).to_pylist():
        is_readable = zipfile.is_zipfile(io.BytesIO(file["content"]))
        sheets = read_cells_with_regex(file["content"]) if is_readable else {}
        sheet_results, rows_by_sheet = [], {}
        for sheet in CASH_SHEETS if file["kind"] == "caja" else SALES_SHEETS:
            result = ("missing_sheet" if is_readable else "unreadable", None, None)
            if sheet.name in sheets:
                width = max(sheets[sheet.name].get(2, [0]))
                rows_by_sheet[sheet] = [
                    (file["file_id"], row_number, *map(cells.get, range(1, width + 1)))
                    for row_number, cells in sheets[sheet.name].items()
                    if row_number > 2 and min(cells) <= width
                ]
                status = "ok" if width == len(sheet.columns) else "wrong_width"
                result = (status, width, len(rows_by_sheet[sheet]))
            sheet_results.append((file["file_id"], sheet.name, *result))
        expected_layout += sheet_results
        if all(result[2] == "ok" for result in sheet_results):
            expected_tickets += rows_by_sheet.get(TICKET_SHEET, [])
    assert expected_tickets
    assert_rows_equal(ingest.workbook_layout_check(spark, data_dir), expected_layout)
    assert_rows_equal(ingest.scan_workbooks(spark, data_dir), expected_tickets)

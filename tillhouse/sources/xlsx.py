"""Per-file parser for the workbook scan: extract the raw cell text from an ``.xlsx`` file.

This module is serialized with the tasks that run it, so it must not import from the package.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import islice
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa

HEADER_ROW = 2
STATUS_OK = "ok"
# A record is a data row (sheet_row, cells) or a sheet's validation result (last three fields).
RECORD_SCHEMA = pa.schema(
    {
        "sheet": pa.string(),
        "sheet_row": pa.int32(),
        "cells": pa.list_(pa.string()),
        "status": pa.string(),
        "width": pa.int32(),
        "data_rows": pa.int64(),
    }
)

_BATCH_ROWS = 2048
_CHUNK_BYTES = 16 * 1024
_ESCAPE_PATTERN = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    expat.ExpatError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _unescape(run: re.Match) -> str:
    return bytes.fromhex(re.sub("[_x]", "", run[0])).decode("utf-16-be", "replace")


def _column_index(letters: str) -> int:
    index = 0
    for letter in letters:
        index = index * 26 + int(letter, 36) - 9
    return index


class _Workbook:
    def __init__(self, content: bytes) -> None:
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = self._links("")["officeDocument"]
        root = ElementTree.fromstring(self._zip.read(workbook_part))
        self._ns = root.tag.removesuffix("workbook")
        rels = self._links(workbook_part)
        self.sheets = {
            sheet.get("name"): rels[value]
            for sheet in root.iter(f"{self._ns}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        }
        shared_strings = (
            self._children(rels["sharedStrings"], "sst")
            if "sharedStrings" in rels
            else ()
        )
        self._strings = [self._text(item) for item in shared_strings]

    def _links(self, part: str) -> dict[str, str]:
        """Return the relationship targets of ``part``, keyed by both relationship id and type."""
        folder, name = posixpath.split(part)
        rels = ElementTree.fromstring(
            self._zip.read(posixpath.join(folder, f"_rels/{name}.rels"))
        )
        return {
            key: posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            for rel in rels
            for key in (rel.attrib["Id"], posixpath.basename(rel.attrib["Type"]))
        }

    def _children(self, part: str, name: str) -> Iterator[ElementTree.Element]:
        """Stream the children of element ``name``, freeing each one after it has been read."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        source = self._zip.open(part)
        parent = None
        while chunk := source.read(_CHUNK_BYTES):
            parser.feed(chunk)
            parent = document.find(f".//{self._ns}{name}") if parent is None else parent
            if parent is not None:
                yield from parent[:-1]
                del parent[:-1]
        parser.close()
        yield from () if parent is None else parent

    def _text(self, item: ElementTree.Element) -> str:
        """Return a string item's text, including rich text runs but not phonetic guides."""
        tag = f"{self._ns}t"
        text = item.findtext(tag, "")
        for run in item.findall(f"{self._ns}r"):
            text += run.findtext(tag, "")
        return _ESCAPE_PATTERN.sub(_unescape, text) if "_x" in text else text

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield each stored row's number and its non-empty cells by column index (both 1-based)."""
        value_tag = f"{self._ns}v"
        inline_tag = f"{self._ns}is"
        index_cache: dict[str, int] = {}
        row_number = 0
        for row in self._children(self.sheets[sheet], "sheetData"):
            row_number = int(row.get("r", row_number + 1))
            cells, column_index = {}, 0
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                if letters not in index_cache:
                    index_cache[letters] = _column_index(letters)
                column_index = index_cache[letters] or column_index + 1
                cell_type = cell.get("t")
                text = cell.findtext(value_tag)
                if cell_type == "s" and text:
                    text = self._strings[int(text)]
                elif (
                    cell_type == "inlineStr"
                    and (item := cell.find(inline_tag)) is not None
                ):
                    text = self._text(item)
                if text:
                    cells[column_index] = text
            yield row_number, cells

    def width(self, sheet: str) -> int:
        row_number, cells = next(
            (row for row in self.rows(sheet) if row[0] >= HEADER_ROW), (0, {})
        )
        return max(cells, default=0) if row_number == HEADER_ROW else 0

    def data(self, sheet: str, width: int) -> Iterator[pa.RecordBatch]:
        column_indices = range(1, width + 1)
        records = (
            {
                "sheet": sheet,
                "sheet_row": row_number,
                "cells": list(map(cells.get, column_indices)),
            }
            for row_number, cells in self.rows(sheet)
            if row_number > HEADER_ROW and cells and min(cells) <= width
        )
        while batch := list(islice(records, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)

    def require_intact(self, sheet: str) -> None:
        expat.ParserCreate().ParseFile(self._zip.open(self.sheets[sheet]))


def decode(
    content: bytes,
    layouts: Sequence[Mapping[str, int]],
    sheets_to_read: Collection[str],
    keep_rows: bool,
) -> list[pa.RecordBatch]:
    """Return each required sheet's status and, if all are valid, the rows of ``sheets_to_read``.

    A layout maps sheet names to expected widths. Every layout with at least one sheet in the file
    is required. If none matches, the first layout is required.

    Rows are buffered until the whole file passes validation, so a corrupt file yields none. The
    buffer is bounded by the format's limit of 1,048,576 rows per sheet.
    """
    results, batches, widths = [], [], layouts[0]
    try:
        workbook = _Workbook(content)
        matched = (layout for layout in layouts if layout.keys() & workbook.sheets)
        widths = {
            sheet: width for layout in matched for sheet, width in layout.items()
        } or widths
        for sheet, expected_width in widths.items():
            if sheet not in workbook.sheets:
                results.append({"sheet": sheet, "status": "missing_sheet"})
                continue
            width, row_count = workbook.width(sheet), None
            if sheet in sheets_to_read:
                row_count = 0
                for batch in workbook.data(sheet, width):
                    row_count += len(batch)
                    batches += [batch] if keep_rows else []
            else:
                workbook.require_intact(sheet)
            status = STATUS_OK if width == expected_width else "wrong_width"
            results.append(
                {
                    "sheet": sheet,
                    "status": status,
                    "width": width,
                    "data_rows": row_count,
                }
            )
    except _CORRUPT_FILE_ERRORS:
        results = [{"sheet": sheet, "status": "unreadable"} for sheet in widths]
    is_valid = all(result["status"] == STATUS_OK for result in results)
    return [
        pa.RecordBatch.from_pylist(results, RECORD_SCHEMA),
        *(batches if is_valid else []),
    ]

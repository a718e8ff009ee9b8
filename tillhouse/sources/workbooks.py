"""Scan point-of-sale workbooks in parallel.

In every sheet, row 1 is a title and row 2 is the header, whose last non-empty cell sets the sheet
width. A workbook is valid if it opens and has every sheet required for its kind at the expected
width. Invalid workbooks are reported and yield no rows. A missing kind is inferred from the sheets.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.plans.scratch import write_scratch_table
from tillhouse.schemas import CASH_KIND, CASH_SHEETS, SHEETS, Sheet
from tillhouse.sources import xlsx

cloudpickle.register_pickle_by_value(xlsx)


def _decode(files: DataFrame, sheets: Sequence[Sheet], keep_rows: bool) -> DataFrame:
    """Run :func:`xlsx.decode` on each file and add the file's identifier columns to its records."""
    sales_widths = {sheet.name: len(sheet.columns) for sheet in (*SHEETS, *sheets)}
    cash_widths = {sheet.name: sales_widths.pop(sheet.name) for sheet in CASH_SHEETS}
    sheets_to_read = {sheet.name for sheet in sheets}
    id_schema = files.drop("kind", "content").schema

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, kind in enumerate(batch["kind"].to_pylist()):
                content = batch["content"][index].as_py()
                layouts = {
                    CASH_KIND: [cash_widths],
                    None: [sales_widths, cash_widths],
                }.get(kind, [sales_widths])
                for records in xlsx.decode(content, layouts, sheets_to_read, keep_rows):
                    id_arrays = [
                        pa.repeat(batch[name][index], len(records))
                        for name in id_schema.names
                    ]
                    yield pa.record_batch(
                        id_arrays + records.columns,
                        names=id_schema.names + records.schema.names,
                    )

    return files.mapInArrow(
        decode_files, StructType([*id_schema, *from_arrow_schema(xlsx.RECORD_SCHEMA)])
    )


@dataclass(frozen=True)
class Workbooks:
    """Decoded workbooks. Every view starts with the file identifier columns."""

    records: DataFrame

    @property
    def _labels(self) -> list[str]:
        return [
            name
            for name in self.records.columns
            if name not in xlsx.RECORD_SCHEMA.names
        ]

    def rows(self, sheet: Sheet) -> DataFrame:
        """Return the sheet's data rows in valid workbooks, as string columns named by position."""
        cells = (
            col("cells")[index].alias(name) for index, name in enumerate(sheet.columns)
        )
        sheet_df = self.records.where(
            (col("sheet") == sheet.name) & col("sheet_row").isNotNull()
        )
        return sheet_df.select(*self._labels, "sheet_row", *cells)

    def layout(self) -> DataFrame:
        """Return the status, width and data row count of each required sheet in each file."""
        status_df = self.records.where(col("status").isNotNull())
        return status_df.select(*self._labels, "sheet", "status", "width", "data_rows")

    def problems(self) -> DataFrame:
        """Return the file, sheet and reason for each validation failure."""
        invalid_df = self.layout().where(col("status") != xlsx.STATUS_OK)
        return invalid_df.select(
            *self._labels, "sheet", col("status").alias("reason"), "width"
        )


def open_workbooks(
    files: DataFrame, sheets: Sequence[Sheet] = SHEETS, scratch_dir: str | None = None
) -> Workbooks:
    """Decode ``sheets`` from each file once, into a table in ``scratch_dir`` that backs all views.

    ``files`` has ``kind``, ``content`` and any file identifier columns. Sales workbooks must
    contain the four standard sheets plus any non-standard ones in ``sheets``.
    """
    records = _decode(files, sheets, keep_rows=True)
    return Workbooks(
        write_scratch_table(records, "workbooks", scratch_dir, partition_by=["sheet"])
    )


def check_layout(files: DataFrame) -> DataFrame:
    """Return :meth:`Workbooks.layout` without loading rows; the tasks emit no cell data."""
    return Workbooks(_decode(files, SHEETS, keep_rows=False)).layout()

"""Read uploaded CSV files with inconsistent byte order marks, line endings and field counts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    from_csv,
    inline_outer,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    when,
)

from tillhouse.functions.cells import amount
from tillhouse.plans.parallel import target_partition_count
from tillhouse.plans.scratch import write_scratch_table
from tillhouse.schemas import TICKET_COLUMNS, Sheet, string_schema, to_ddl
from tillhouse.sources.csv_tables import CSV_OPTIONS, nullify_markers
from tillhouse.sources.uploads import FILE_WAVES

# Placeholders that spreadsheet programs and scripts write for missing values.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "null")

# A record ends at the first line break outside a quoted field. Most lines contain no quotes.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf'(?:\A\uFEFF)?+([^"\r\n]*+|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)'
)
_MALFORMED_COLUMN = "_malformed"
_MAX_FIELDS = 20_000


def _split_records(files: DataFrame) -> DataFrame:
    """Split each file into raw CSV records, skipping the header.

    Records are always repartitioned so that a single task does not parse all of a large file.
    """
    num_file_partitions = target_partition_count(files, FILE_WAVES)
    partitioned_files = (
        files.repartition(num_file_partitions, "file_id")
        if num_file_partitions
        else files
    )
    raw_records = regexp_extract_all(
        col("content").cast("string"), lit(_RECORD_PATTERN)
    )
    numbered_records = posexplode_outer(array_remove(raw_records, "")).alias(
        "record_number", "record"
    )
    records = partitioned_files.select("file_id", "file_name", numbered_records).filter(
        col("record_number") > 0
    )
    num_record_partitions = num_file_partitions or max(files.rdd.getNumPartitions(), 1)
    return records.repartition(num_record_partitions, "file_id", "record_number")


def _parse_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse records into ``columns``, setting ``_malformed`` when the field count is wrong."""
    record = col("record")
    # Spark's parser fails on very wide records, so substitute a placeholder with one extra field.
    is_oversized = (octet_length(record) > _MAX_FIELDS) & record.rlike(
        rf"\A(?:{_FIELD_PATTERN},){{{len(columns)}}}"
    )
    fields = from_csv(
        when(is_oversized, "," * len(columns)).otherwise(record),
        to_ddl(string_schema([*columns, _MALFORMED_COLUMN])),
        {**CSV_OPTIONS, "columnNameOfCorruptRecord": _MALFORMED_COLUMN},
    )
    # Flatten the struct with a generator so downstream filters do not parse each record again.
    return _split_records(files).select("*", inline_outer(array(fields)))


@dataclass(frozen=True)
class CsvRecords:
    """Parsed CSV records, each expected to have one field per entry in ``columns``."""

    parsed: DataFrame
    columns: Sequence[str]

    def rows(self, null_markers: Sequence[str] = MISSING_MARKERS) -> DataFrame:
        """Return ``file_id`` and the fields, mapped by position, of each well-formed record."""
        well_formed = self.parsed.filter(col(_MALFORMED_COLUMN).isNull())
        return nullify_markers(
            well_formed.select("file_id", *self.columns), null_markers
        )

    def malformed(self) -> DataFrame:
        """Return the raw text, source file and record number of each malformed record."""
        malformed = self.parsed.filter(col(_MALFORMED_COLUMN).isNotNull())
        return malformed.select("file_id", "file_name", "record_number", "record")


def open_csv_files(files: DataFrame, sheet: Sheet, scratch_dir: str) -> CsvRecords:
    """Parse the CSV files for ``sheet`` once and materialize the result in ``scratch_dir``."""
    parsed_df = _parse_records(files, sheet.columns)
    pruned_df = parsed_df.withColumn(
        "record", when(col(_MALFORMED_COLUMN).isNotNull(), col("record"))
    )
    return CsvRecords(
        write_scratch_table(pruned_df, f"csv-{sheet.table}", scratch_dir), sheet.columns
    )


def parse_text_records(
    files: DataFrame,
    columns: Sequence[str] = TICKET_COLUMNS,
    null_markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Parse ``files`` and return :meth:`CsvRecords.rows` without writing a scratch table."""
    return CsvRecords(_parse_records(files, columns), columns).rows(null_markers)


def find_malformed_records(
    files: DataFrame, columns: Sequence[str] = TICKET_COLUMNS
) -> DataFrame:
    """Parse ``files`` and return :meth:`CsvRecords.malformed` without writing a scratch table."""
    return CsvRecords(_parse_records(files, columns), columns).malformed()


def parse_ticket_records(files: DataFrame) -> DataFrame:
    """Parse uploaded tickets, casting ``id`` to bigint and ``total`` to decimal (null if invalid)."""
    return parse_text_records(files).withColumns(
        {"id": col("id").try_cast("bigint"), "total": amount(col("total"))}
    )

"""Read and write spreadsheet-style CSV tables, with a header and quotes escaped by doubling.

Strings round-trip unchanged, including leading and trailing whitespace and line breaks. The
exception is the empty string, which CSV cannot distinguish from null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_contains, lit, when

from tillhouse.functions.numbers import row_count
from tillhouse.schemas import to_ddl

CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',  # The default would drop NUL characters.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap the file size to limit the input per read task.
_RECORDS_PER_FILE = 500_000
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def write_csv(
    df: DataFrame, path: str, headers: Sequence[str] | None = None, gzip: bool = False
) -> int:
    """Overwrite the CSV table at ``path`` and return the number of records written."""
    observation = Observation()
    options = CSV_OPTIONS | (_GZIP_OPTIONS if gzip else {})
    output_df = df.toDF(*headers) if headers else df
    output_df.observe(observation, row_count().alias("records")).write.options(
        **options,
        header=True,
        lineSep="\n",
        emptyValue="",
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(path, mode="overwrite")
    return observation.get["records"]


def nullify_markers(df: DataFrame, null_markers: Sequence[str]) -> DataFrame:
    """Replace strings that exactly match one of ``null_markers``, such as ``NA``, with null."""
    marker_array = lit(list(null_markers)).cast("array<string>")
    string_columns = (
        name for name, dtype in df.dtypes if dtype == "string" and null_markers
    )
    return df.withColumns(
        {
            name: when(~array_contains(marker_array, df[name]), df[name])
            for name in string_columns
        }
    )


def read_csv(
    spark: SparkSession, path: str, schema: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a table written by :func:`write_csv`, applying ``schema`` by position.

    A malformed record fails the read. Without ``schema``, column names come from the header and
    types are inferred, which requires an extra pass over the data.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, header=True, lineSep="\n", multiLine=True, mode="FAILFAST"
    )
    return (
        reader.csv(path, schema=to_ddl(schema))
        if schema
        else reader.csv(path, inferSchema=True)
    )

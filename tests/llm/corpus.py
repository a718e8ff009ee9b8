"""Small test corpora. All words, addresses and numbers are synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.conftest import LARGE_DATA_CONF
from tillhouse.session import session_settings

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    component_id count doc first found group host ids key left line lines matches path removed row
    rule score size start tokens toxic verdict version words
""".split()


def words(count, seed):
    rng = random.Random(seed)
    alphabet = "abcdefghilmnoprstuñé"
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(word_count, seed):
    return " ".join(words(word_count, seed))


def table(spark, rows, **types):
    """Build a multi-partition DataFrame with extra :data:`CONFLICTING_COLUMN_NAMES` columns."""
    records = [dict(zip(types, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(types))
    ).coalesce(3)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES if name not in types}
    )


def documents(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def sample_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def run_sql(sql, **dataframes):
    with duckdb.connect() as connection:
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).fetchall()


def run_with_both_plans(spark, compute):
    """Return the results of ``compute(session)`` under the broadcast and large-data plans."""

    def run(settings):
        session = spark.newSession()
        with session_settings(session, settings):
            return compute(session)

    with ThreadPoolExecutor() as pool:
        return list(
            pool.map(run, [{}, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "3"}])
        )

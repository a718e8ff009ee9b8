"""Join strategies for skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillhouse.plans.scratch import Store, checkpoint

BROADCAST_SETTING = "spark.tillhouse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_HOT_KEY_SHARE = 0.002
_SLOT_BYTES = 8
_TILE_ROWS = 128


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes in Spark's in-memory row format."""
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value).cast("bigint")
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0).cast("bigint"),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    else:
        return lit(_SLOT_BYTES)
    return coalesce(payload_bytes, lit(0)) + _SLOT_BYTES


def _estimate_table_bytes(table: DataFrame) -> Column:
    row_bytes = sum(
        _estimate_value_bytes(table[field.name], field.dataType)
        for field in table.schema
    )
    return coalesce(F.sum(row_bytes), lit(0)).alias("size")


@dataclass(frozen=True)
class Measured:
    """A materialized ``table`` and its estimated ``size`` in bytes, which is 0 only if empty."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, table: DataFrame) -> "Measured":
        """Estimate a table's size with a separate scan."""
        return cls(table, table.agg(_estimate_table_bytes(table)).first()["size"])

    @classmethod
    def stored(cls, rows: DataFrame, store: Store) -> "Measured":
        """Materialize ``rows`` and estimate their size during the write."""
        observation = Observation()
        table = store(rows.observe(observation, _estimate_table_bytes(rows)))
        return cls(table, observation.get["size"])

    def named(self, *columns: str) -> "Measured":
        """Return a copy with the columns renamed by position."""
        return Measured(self.table.toDF(*columns), self.size)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within ``spark.tillhouse.broadcastBytes``."""
        conf = self.table.sparkSession.conf
        return self.size <= int(
            conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | Measured,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    The lookup is broadcast if its estimated size allows; otherwise the join is salted. Unless the
    lookup is :class:`Measured` it is read twice, so materialize or checkpoint it first. ``how`` is
    ``inner``, ``left``, ``semi`` or ``anti``. If ``rows`` is expensive to compute, as in a chain of
    joins, pass the materialized source of its join keys as ``keys_from`` to detect hot keys there
    instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    measured = lookup if isinstance(lookup, Measured) else Measured.of(lookup)
    if measured.fits_broadcast:
        return rows.join(broadcast(measured.table), keys, how)
    return salted_join(rows, measured.table, keys, how, keys_from)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``rows``, including null, across tasks.

    One scan of the key columns finds at most 500 candidates that include all hot keys. Only their
    lookup rows are replicated for every salt. The salt is derived from the input partition ID, so
    it is deterministic across task retries.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*keys)
    hashes = (rows if keys_from is None else keys_from).select(key_hash.alias("key"))
    hot_key_hashes = hashes.freqItems(["key"], _HOT_KEY_SHARE).first()[0]
    num_copies = when(key_hash.isin(hot_key_hashes), num_salts).otherwise(1)
    salted = rows.withColumn("_salt", pmod(spark_partition_id(), num_copies))
    # Equal values are only guaranteed the same hash if they have the same type.
    cast_lookup = lookup.withColumns(
        {key: col(key).cast(dict(rows.dtypes)[key]) for key in keys}
    )
    replicated = cast_lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_copies - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int | None = None
) -> DataFrame:
    """Run a many-to-many inner join of two materialized tables.

    Adaptive query execution detects skew by input size, so it misses keys with high fan-out. Each
    such key is split into a grid of tiles that each join a bounded number of rows. A row's tile is
    derived from its position in the materialized table, so it is deterministic across task retries.
    """
    tile_rows = tile_rows or _TILE_ROWS
    tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    grid_sizes = tagged_keys.groupBy(*keys).agg(
        ceil(count_if("_left") / tile_rows).alias("_rows"),
        ceil(count_if(~col("_left")) / tile_rows).alias("_columns"),
    )
    hot_key_grids = checkpoint(grid_sizes.filter(col("_rows") * col("_columns") > 1))
    if hot_key_grids.isEmpty():
        return left.join(right, list(keys))
    tile_keys = [*keys, "_rows", "_columns"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(rows: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        with_row_id = rows.withColumn("_place", monotonically_increasing_id())
        replica_ids = sequence(
            lit(0).cast("bigint"), coalesce(replica_axis, lit(1)) - 1
        )
        return (
            lookup_join(with_row_id, hot_key_grids, keys, "left")
            .withColumn(
                hash_axis, pmod(xxhash64("_place"), coalesce(hash_axis, lit(1)))
            )
            .withColumn(replica_axis, explode(replica_ids))
            .drop("_place")
            .repartition(num_partitions, *tile_keys)
        )

    left_tiled = assign_tiles(left, "_rows", "_columns")
    right_tiled = assign_tiles(right, "_columns", "_rows")
    return left_tiled.join(right_tiled.hint("merge"), tile_keys).drop(
        "_rows", "_columns"
    )


def with_global_aggregates(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to every row without shuffling ``rows`` into a single partition.

    The aggregates are computed in one scalar subquery. ``rows`` is read twice, so materialize or
    checkpoint it first.
    """
    totals = rows.agg(
        struct(*(value.alias(name) for name, value in aggregates.items()))
    )
    return rows.withColumn("_totals", totals.scalar()).select(
        *rows.columns, "_totals.*"
    )

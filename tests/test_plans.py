"""Test that the shared plan helpers match Spark's built-in operators and mitigate key skew."""

import random
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lag,
    lead,
    lit,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from tests.compare import assert_rows_equal
from tillhouse.models import forecasting
from tillhouse.plans.components import connected_components
from tillhouse.plans.joins import (
    BROADCAST_SETTING,
    Measured,
    lookup_join,
    tiled_join,
    with_global_aggregates,
)
from tillhouse.plans.ordered import ordered_scan
from tillhouse.plans.parallel import run_concurrently
from tillhouse.plans.scratch import (
    checkpoint,
    write_scratch_table,
    get_checkpoint_dir,
    temporary_folder,
    workspace,
)
from tillhouse.session import session_settings
from tillhouse.sources import workbooks


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 1 and a third have a null key."""
    bucket = col("id") % 3
    key = when(bucket == 0, 1).when(bucket == 1, col("id") % 1000)
    return spark.range(0, 30_000, 1, 8).withColumn("key", key)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, skewed, how):
    lookup_df = spark.range(500).select(
        col("id").cast("int").alias("key"), lit("x").alias("tag")
    )
    joined_df = lookup_join(skewed, lookup_df, "key", how)
    assert_rows_equal(joined_df, skewed.join(lookup_df, "key", how))
    assert (
        max_partition_fraction(joined_df)
        < 0.4
        < 1.1 * max_partition_fraction(skewed.join(lookup_df, "key", how))
    )


def test_tiled_join_splits_many_to_many_hot_key_across_partitions(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    left_df, right_df = (
        spark.range(n).select(key, col("id").alias(f"id{n}")) for n in (900, 1500)
    )
    joined_df = tiled_join(left_df, right_df, ["key"])
    assert_rows_equal(joined_df, left_df.join(right_df, "key"))
    assert max_partition_fraction(joined_df) < 0.45


def test_broadcast_size_check_includes_nested_values(spark):
    def make_nested_df(length):
        return spark.range(10).withColumn("id", array(struct(repeat(lit("x"), length))))

    with session_settings(spark, {BROADCAST_SETTING: "1000"}):
        assert Measured.of(make_nested_df(10)).fits_broadcast
        assert not Measured.of(make_nested_df(100)).fits_broadcast


@pytest.mark.parametrize(
    ("kept", "size"), [("true", 51), ("count > 10", 0), ("false", 0)]
)
def test_table_size_is_measured_on_write(spark, kept, size):
    counts_df = (
        spark.range(30).groupBy((col("id") % 3).cast("string").alias("key")).count()
    )
    with workspace(spark, "sizes") as store:
        measured = Measured.stored(counts_df.filter(kept), store)
        assert measured.size == Measured.of(measured.table).size == size


def test_global_aggregates_are_added_to_every_row(spark):
    assert_rows_equal(
        with_global_aggregates(spark.range(3), all=F.sum("id")),
        [(0, 3), (1, 3), (2, 3)],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("groups", [[], ["key"]])
def test_ordered_scan_matches_window_and_splits_groups_across_partitions(
    skewed, groups
):
    scanned_df = ordered_scan(
        skewed,
        [-col("id")],
        groups,
        running={"sum": "id"},
        previous={"before": "key"},
        following={"after": "id"},
    )
    window = Window.partitionBy(*groups).orderBy(desc("id"))
    window_exprs = (F.sum("id"), lag("key"), lead("id"))
    assert_rows_equal(
        scanned_df, skewed.select("*", *(expr.over(window) for expr in window_exprs))
    )
    assert max_partition_fraction(scanned_df.filter("key = 1 AND sum >= 0")) < 0.8


@pytest.mark.usefixtures("as_if_large")
def test_results_are_unchanged_after_shuffle_file_loss(spark, skewed):
    numbered_df = ordered_scan(skewed, ["id"], ["key"], running={"place": lit(1)})
    result_df = lookup_join(
        numbered_df, checkpoint(skewed.groupBy("key").count()), "key", "left"
    )
    rows_before = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(result_df.collect(), rows_before)


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "300"])
def test_connected_components_of_chains_stars_and_isolated_edges(
    spark, broadcast_bytes
):
    nodes = [f"n{number:03}" for number in range(160)]
    random.Random(1).shuffle(nodes)
    chain = nodes[:60]
    star = nodes[60:150]
    pair_nodes = nodes[150:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2], strict=True))
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((leaf, star[0]) for leaf in star),
        *pairs,
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], ("alone", "alone"), ("half", None)]
    )
    expected = [
        (node, min(component))
        for component in (chain, star, *pairs)
        for node in component
    ]
    with session_settings(spark, {BROADCAST_SETTING: broadcast_bytes}):
        assert_rows_equal(connected_components(edges_df), expected)


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_of_star_graph_without_broadcast(spark):
    edges_df = spark.range(1, 500).select(lit(250).cast("bigint").alias("hub"), "id")
    assert_rows_equal(
        connected_components(edges_df), [(node, 1) for node in range(1, 500)]
    )
    assert connected_components(edges_df.limit(0)).isEmpty()


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = write_scratch_table(spark.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_temporary_folder_is_deleted_on_exit(spark):
    with temporary_folder(spark, "numbers") as folder:
        assert write_scratch_table(spark.range(3), "three", folder).count() == 3
    assert not Path(folder).exists() and Path(folder).parent.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_task_code_unpickles_without_package_installed(tmp_path):
    pickled = cloudpickle.dumps([workbooks.xlsx, forecasting.numerics])
    script = "import pickle, sys; sys.modules['tillhouse'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )

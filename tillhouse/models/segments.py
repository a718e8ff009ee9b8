"""Cluster regular customers by the menu sections they buy from."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct, transform

from tillhouse.operators.customers import known
from tillhouse.operators.menu import filter_menu_lines
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.ordered import ordered_scan
from tillhouse.plans.parallel import map_concurrently
from tillhouse.plans.scratch import checkpoint, write_scratch_table, temporary_folder


def section_profiles(lines: DataFrame, folder: str, min_lines: int = 5) -> DataFrame:
    """Build each regular customer's ``line_count`` and ``profile`` and store them in ``folder``.

    The profile is a sparse vector of purchase shares, with one dimension per section sold.
    """
    section_counts = (
        known(filter_menu_lines(lines)).groupBy("customer", "seccion").count()
    )
    stored_counts = write_scratch_table(section_counts, "counts", folder)
    distinct_sections = stored_counts.select("seccion").distinct()
    indexed_sections = ordered_scan(
        distinct_sections, ["seccion"], running={"n": lit(1)}
    )
    sections = write_scratch_table(indexed_sections, "sections", folder)
    entries = collect_list(
        struct((col("n") - 1).cast("int").alias("dimension"), "count")
    )
    sparse_vector = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(sections.count()).alias("size"),
        col("bought.dimension").alias("indices"),
        transform("bought.count", lambda count: count / col("line_count")).alias(
            "values"
        ),
    )
    profiles = (
        lookup_join(stored_counts, sections, "seccion")
        .groupBy("customer")
        .agg(F.sum("count").alias("line_count"), sort_array(entries).alias("bought"))
        .filter(col("line_count") >= min_lines)
        .select("customer", "line_count", sparse_vector.alias("profile"))
    )
    # The struct matches the Parquet layout of a sparse vector, so it can be read back as VectorUDT.
    profiles.write.parquet(f"{folder}/profiles")
    schema = profiles.drop("profile").schema.add("profile", VectorUDT())
    return lines.sparkSession.read.schema(schema).parquet(f"{folder}/profiles")


def customer_segments(
    lines: DataFrame, num_segments: int = 6, min_lines: int = 5, num_runs: int = 4
) -> DataFrame:
    """Assign each regular customer a k-means ``segment``.

    K-means can converge to a poor local optimum, so the lowest-cost model of several runs is used.
    The first run uses k-means|| initialisation, whose well-separated centres fill every segment.
    The others use random initialisation, to avoid dedicating a segment to a few outliers.
    """

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments,
            featuresCol="profile",
            predictionCol="segment",
            initMode="random" if seed else "k-means||",
            seed=seed,
            tol=2e-3,
            solver="row",  # the block solver fails if duplicate profiles leave fewer than k centres
        ).fit(profiles)

    with temporary_folder(lines.sparkSession, "segments") as folder:
        profiles = section_profiles(lines, folder, min_lines)
        if profiles.isEmpty():
            return checkpoint(
                profiles.select("customer", "line_count", lit(0).alias("segment"))
            )
        models = map_concurrently(lines.sparkSession, fit, range(num_runs))
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return checkpoint(best_model.transform(profiles).drop("profile"))

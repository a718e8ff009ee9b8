"""Connected components of a graph with long chains and high-degree nodes.

Each pass merges every node into the neighbour with the lowest hash, which removes a constant
fraction of the nodes for any topology (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). The number of passes is thus logarithmic, and each reads less data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillhouse.plans.joins import Measured, lookup_join
from tillhouse.plans.scratch import Store, checkpoint, workspace

# With the same seed, pass one centres a star on its lowest-hash node and pass two contracts it.
_PASSES_PER_HASH = 2


def _distinct_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    normalized = edges.select(
        least(src, dst).alias("low"), greatest(src, dst).alias("high")
    )
    return normalized.filter(col("low") < col("high")).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    low_hash, high_hash = (
        xxhash64(lit(seed), endpoint) for endpoint in ("low", "high")
    )
    candidates = edges.select(
        explode(array("low", "high")).alias("node"),
        when(low_hash <= high_hash, col("low")).otherwise(col("high")).alias("target"),
        least(low_hash, high_hash).alias("rank"),
    )
    return candidates.groupBy("node").agg(min_by("target", "rank").alias("target"))


def _contract_edges(edges: DataFrame, targets: Measured) -> DataFrame:
    remapped = edges
    for endpoint in ("low", "high"):
        remapped = lookup_join(
            remapped,
            targets.named(endpoint, f"new_{endpoint}"),
            endpoint,
            keys_from=edges,
        )
    return _distinct_edges(remapped, "new_low", "new_high")


def _compose_targets(first: Measured, *later_mappings: Measured) -> DataFrame:
    targets = first.table
    for mapping in later_mappings:
        joined = lookup_join(targets, mapping.named("target", "next"), "target", "left")
        targets = joined.select("node", coalesce("next", "target").alias("target"))
    return targets


def _resolve_final_targets(passes: Sequence[Measured], store: Store) -> DataFrame:
    """Resolve each ``node`` to its final ``target``.

    Mappings are composed in reverse pass order, so no large one is joined twice. Those small
    enough to broadcast are chained in a single step.
    """
    later_mappings = []
    for targets in reversed(passes[1:]):
        later_mappings = [targets, *later_mappings]
        if len(later_mappings) > 1 and not targets.fits_broadcast:
            later_mappings = [Measured.stored(_compose_targets(*later_mappings), store)]
    return (
        store(_compose_targets(passes[0], *later_mappings))
        if later_mappings
        else passes[0].table
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by its smallest node.

    ``edges`` must have two columns of the same type. Contraction repeats until no edges remain.
    """
    with workspace(edges.sparkSession, "components") as store:
        remaining, passes = (
            Measured.stored(_distinct_edges(edges, *edges.columns), store),
            [],
        )
        while remaining.size:
            targets = _merge_targets(
                remaining.table, seed=len(passes) // _PASSES_PER_HASH
            )
            passes.append(Measured.stored(targets, store))
            remaining = Measured.stored(
                _contract_edges(remaining.table, passes[-1]), store
            )
        if not passes:
            return checkpoint(remaining.table.toDF("node", "component"))

        labels = _resolve_final_targets(passes, store)
        component_ids = labels.groupBy("target").agg(F.min("node").alias("component"))
        components = lookup_join(
            labels, Measured.stored(component_ids, store), "target"
        )
        return checkpoint(components.select("node", "component"))

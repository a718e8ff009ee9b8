"""Exact Jaccard similarity join of documents on their word shingle sets.

1. Documents with identical sets form one equivalence class. A class is pruned once enough of its
   shingles are known to be unique to it; counting the shingles in one hash range prunes most.
2. The remaining sets are sorted in a global order, rarest shingle first. Similar sets share a
   prefix token, and the sets sharing such a token are assigned to the block of their lowest key.
   Each set is therefore replicated only a few times, regardless of its prefix length.
3. Each block is joined using a prefix tree (:mod:`tillhouse.llm.prefix_tree`), in tiles of bounded
   size. To find connected components, a large block is first hash-partitioned twice into small
   buckets, whose overlap connects near duplicates. Only the sets outside the block's largest
   component are then compared with all the others.

Shingles are compared by a 56-bit hash, and sets are identified by a 64-bit hash.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.balance import tiles
from tillhouse.llm.batches import (
    lengths_to_offsets,
    make_list_array,
    map_slices,
    make_struct_array,
)
from tillhouse.llm.expressions import document_key, text_or_empty
from tillhouse.llm.prefix_tree import find_similar_sets
from tillhouse.llm.words import ngram_hashes, word_hashes
from tillhouse.plans.components import connected_components
from tillhouse.plans.joins import lookup_join, salted_join
from tillhouse.plans.scratch import Store, checkpoint, workspace

_SHINGLE_BITS = 56
_SHINGLE_SET_TYPE = "struct<key: bigint, size: bigint, shingles: array<bigint>>"
_EDGE_SCHEMA = "one bigint, other bigint, shared bigint, combined bigint"
# When sizing tiles, a set counts as one unit per this many tokens, and as at least one.
_TOKENS_PER_SET = 1000
# Keep buckets small: they only need to connect their sets, and the cost is quadratic in their size.
_PARTS_PER_TILE = 4


def _shingle_sets(
    texts: pa.Array, width: int, sample_fraction: float
) -> pa.StructArray:
    """Return the key, size and sampled shingles of each text's shingle set.

    The sample contains the shingles in the lowest ``sample_fraction`` of the hash range.
    """
    words, offsets = word_hashes(texts)
    ngrams = ngram_hashes(words, width)
    keys, sizes, samples = [], [], []
    for start, end in pairwise(offsets.tolist()):
        is_short = end - start < width
        shingles = (
            ngram_hashes(words[start:end], end - start)
            if is_short
            else ngrams[start : end - width + 1]
        )
        shingles = np.sort(shingles >> np.uint64(64 - _SHINGLE_BITS)).view(np.int64)
        shingles = np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )
        keys.append(xxhash.xxh3_64_intdigest(shingles))
        sizes.append(len(shingles))
        samples.append(
            shingles[: shingles.searchsorted(int(sample_fraction * 2**_SHINGLE_BITS))]
        )
    return make_struct_array(
        key=np.array(keys, np.uint64).view(np.int64),
        size=np.array(sizes, np.int64),
        shingles=make_list_array(
            lengths_to_offsets([len(sample) for sample in samples]),
            np.concatenate(samples),
        ),
    )


def _join_tile(tile: pa.Table, percent: int, spanning: bool) -> pa.Table:
    """Return a tile's similarity edges; if ``spanning``, only those that merge two components."""
    keys = tile["key"].to_numpy()
    sizes = tile["size"].to_numpy()
    build_indices, probe_indices = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("stored", "probing")
    )
    sets = tile["tokens"].to_numpy()
    components = keys.copy()
    edges = []
    for probe, neighbors, overlaps in find_similar_sets(
        sets, sizes, build_indices, probe_indices, percent
    ):
        is_disconnected = components[neighbors] != components[probe]
        for neighbor, overlap in zip(
            neighbors[is_disconnected], overlaps[is_disconnected], strict=True
        ):
            if components[neighbor] != components[probe]:
                union_size = sizes[probe] + sizes[neighbor] - overlap
                edges.append((keys[probe], keys[neighbor], overlap, union_size))
                if spanning:
                    components[components == components[neighbor]] = components[probe]
    columns = np.array(edges, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), ["one", "other", "shared", "combined"])


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    A text's set contains its distinct n-grams of ``shingle_words`` words; a shorter text is a
    single shingle. Texts are never truncated. Null texts and texts without words have an empty set
    and match nothing. ``tile_sets`` is the approximate number of sets on each side of a task and
    does not affect the results.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_sets: int = 256

    def _sets(self, sample_fraction: float) -> Column:
        width = self.shingle_words
        sets = map_slices(
            text_or_empty(),
            lambda batch: _shingle_sets(batch, width, sample_fraction),
            _SHINGLE_SET_TYPE,
        )
        return sets.alias("set")

    def _spare(self, to_larger: bool = False) -> Column:
        """Return the maximum number of a set's shingles that can be missing from a similar set.

        ``to_larger`` gives the tighter bound that applies when the other set is at least as large.
        """
        denominator = 100 + self.percent if to_larger else 100
        return expr(f"size * {100 - self.percent} div {denominator}")

    def _classes(self, docs: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
        """Group documents with identical shingle sets into equivalence classes.

        Return two DataFrames: the ``doc`` and ``key`` of each row, and the ``first_id`` of each key
        with a ``hopeful`` flag marking the candidates for the similarity join.
        """
        sample_fraction = min(1.5 * (100 - self.percent) / 100, 1.0)
        keyed = docs.select(document_key().alias("doc"), self._sets(sample_fraction))
        doc_sets = store(keyed.select("doc", "set.*"))
        by_shingle = doc_sets.select(
            "key", explode("shingles").alias("shingle")
        ).groupBy("shingle")
        unique_shingle_counts = (
            by_shingle.agg(F.min("key").alias("key"), F.max("key").alias("last"))
            .filter("key = last")
            .groupBy("key")
            .count()
        )
        classes = (
            doc_sets.filter("size > 0")
            .groupBy("key", "size")
            .agg(F.min("doc").alias("doc"), F.min("doc.doc_id").alias("first_id"))
            .join(unique_shingle_counts, "key", "left")
            .withColumn("hopeful", coalesce("count", lit(0)) <= self._spare())
        )
        return doc_sets.drop("shingles"), store(
            classes.select("key", "doc", "first_id", "hopeful")
        )

    def _ordered_sets(
        self, docs: DataFrame, classes: DataFrame, store: Store
    ) -> DataFrame:
        """Return the ``tokens`` each candidate set shares with other candidates, rarest first."""
        texts = docs.select(document_key().alias("doc"), "text")
        candidates = lookup_join(texts, classes.filter("hopeful").select("doc"), "doc")
        sets = store(
            candidates.select(self._sets(1.0)).select("set.*").dropDuplicates(["key"])
        )
        postings = sets.select("key", "size", explode("shingles").alias("shingle"))
        frequency = floor(2 * log2("count")).alias("level")
        shared = (
            postings.groupBy("shingle")
            .count()
            .filter("count > 1")
            .select("shingle", frequency)
        )
        token = shiftleft("level", _SHINGLE_BITS) + col("shingle")
        ordered = (
            salted_join(postings, store(shared), ["shingle"], "inner")
            .groupBy("key", "size")
            .agg(sort_array(collect_list(token)).alias("tokens"))
        )
        return store(ordered.filter(col("size") - F.size("tokens") <= self._spare()))

    def _blocks(self, ordered: DataFrame, store: Store) -> DataFrame:
        """Assign sets to blocks by prefix filtering, with one row per ``block`` and ``key``.

        ``stored`` marks the build side: sets that may be the smaller one of a matching pair.
        """
        size = col("size")
        length = col("length")
        position = col("at")
        prefix = F.slice("tokens", 1, (self._spare() + 1 - (size - length)).cast("int"))
        prefixes = ordered.withColumn("length", F.size("tokens")).select(
            "key", size, length, posexplode(prefix).alias("at", "token")
        )
        is_build_side = size - length + position <= self._spare(to_larger=True)
        token_blocks = prefixes.groupBy("token").agg(
            F.min(when(is_build_side, col("key"))).alias("block"),
            F.min(when(is_build_side, size)).alias("smallest"),
            count("*").alias("holders"),
        )
        token_blocks = store(
            token_blocks.filter("holders > 1 AND block IS NOT NULL").drop("holders")
        )
        # Positional filter: from its first shared token onward, a set must have enough tokens
        # left to match the smallest candidate.
        remaining_tokens = (length - position).cast("bigint")
        load = ceil(length / _TOKENS_PER_SET) / self.tile_sets
        return store(
            salted_join(prefixes, token_blocks, ["token"], "inner")
            .filter(
                remaining_tokens * (100 + self.percent)
                >= self.percent * (size + col("smallest"))
            )
            .groupBy("block", "key", load.alias("load"))
            .agg(bool_or(is_build_side).alias("stored"))
        )

    def _links(self, tiled: DataFrame, ordered: DataFrame, spanning: bool) -> DataFrame:
        percent = self.percent
        with_tokens = tiled.select("tile", "key", "stored", "probing").join(
            ordered, "key"
        )
        return with_tokens.groupBy("tile").applyInArrow(
            lambda tile: _join_tile(tile, percent, spanning), _EDGE_SCHEMA
        )

    def _links_between(
        self,
        build_side: DataFrame,
        probe_side: DataFrame,
        ordered: DataFrame,
        store: Store,
        spanning: bool,
    ) -> DataFrame:
        """Return similarity edges between build-side and probe-side sets in the same ``group``."""
        left, right = (
            side.select("group", "key", "load", lit(side is build_side).alias("left"))
            for side in (build_side, probe_side)
        )
        tiled = tiles(left.unionByName(right), "key", col("load"), store)
        sides = tiled.withColumns({"stored": col("left"), "probing": ~col("left")})
        return self._links(sides, ordered, spanning)

    def _components(
        self, blocks: DataFrame, ordered: DataFrame, store: Store
    ) -> DataFrame:
        """Return the ``key`` and connected ``component`` of every set with at least one edge."""
        bucket_counts = blocks.groupBy("block").agg(
            ceil(F.sum("load") * _PARTS_PER_TILE).alias("parts")
        )
        large_blocks = store(bucket_counts.filter("parts > 1"))
        sized_blocks = lookup_join(blocks, large_blocks, "block", "left")
        salts = explode(when(col("parts") > 1, lit([0, 1])).otherwise(lit([0])))
        bucket = xxhash64(
            "block", "deal", pmod(xxhash64("block", "deal", "key"), "parts")
        )
        bucketed = sized_blocks.withColumn("deal", salts).withColumns(
            {"tile": bucket, "probing": lit(True)}
        )
        edges = self._links(bucketed, ordered, spanning=True).select("one", "other")
        components = connected_components(edges).toDF("key", "component")
        if large_blocks.isEmpty():
            return components

        members = sized_blocks.filter("parts > 1").join(components, "key", "left")
        sizes = (
            members.filter(col("component").isNotNull())
            .groupBy("block", "component")
            .count()
        )
        largest_components = sizes.groupBy("block").agg(
            F.max(struct("count", "component")).alias("main")
        )
        is_outside_largest = ~coalesce(
            col("component") == col("main.component"), lit(False)
        )
        with_largest = lookup_join(members, store(largest_components), "block", "left")
        members = store(with_largest.withColumn("stray", is_outside_largest))
        # Sets outside the largest component are probed by all block members; sets inside it are
        # probed only by those outside.
        build_side = members.filter("stored").withColumn(
            "group", xxhash64("block", "stray")
        )
        replicated = members.withColumn("kind", explode(lit([True, False]))).filter(
            "kind OR stray"
        )
        probe_side = replicated.withColumn("group", xxhash64("block", "kind"))
        extra_edges = store(
            self._links_between(build_side, probe_side, ordered, store, spanning=True)
        )
        if extra_edges.isEmpty():
            return components
        merged = connected_components(
            components.union(extra_edges.select("one", "other"))
        )
        return merged.toDF("key", "component")

    def _grouped(self, docs: DataFrame) -> DataFrame:
        with workspace(docs.sparkSession, "jaccard") as store:
            doc_sets, classes = self._classes(docs, store)
            ordered = self._ordered_sets(docs, classes, store)
            components = self._components(self._blocks(ordered, store), ordered, store)
            class_components = classes.select("key", "first_id").join(
                components, "key", "left"
            )
            min_ids = class_components.dropna(subset="component").groupBy("component")
            min_ids = store(min_ids.agg(F.min("first_id").alias("smallest")))
            labels = store(
                lookup_join(class_components, min_ids, "component", "left").drop(
                    "component"
                )
            )
            return checkpoint(
                lookup_join(doc_sets, labels, "key", "left").select(
                    "doc.doc_id",
                    col("size").alias("n_shingles"),
                    coalesce("smallest", "first_id", "doc.doc_id").alias(
                        "component_id"
                    ),
                    coalesce("first_id", "doc.doc_id").alias("equal_to"),
                    "doc",
                )
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``equal_to`` for each row.

        ``component_id`` is the smallest id in the row's connected component, and ``equal_to`` is
        the smallest id with an identical set; both may be the row's own id. Duplicate rows each get
        a result. Rows with a null id are matched normally, but never represent a component.
        """
        return self._grouped(docs).drop("doc")

    def keep_one_of_each(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the rows whose ``doc_id`` equals their ``component_id``.

        These rows are returned unchanged, including any duplicate copies of them in the input.
        """
        is_representative = col("doc_id").eqNullSafe(col("component_id"))
        duplicates = self._grouped(docs).filter(~is_representative).select("doc")
        rows = docs.select(struct("*").alias("row"), document_key().alias("doc"))
        return lookup_join(rows, duplicates, "doc", "anti").select("row.*")

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``other_id`` and ``similarity`` for matching pairs of distinct sets.

        Each set is identified by its ``equal_to`` from :meth:`groups`, and ``other_id`` is the
        greater id. Unlike groups, the output is quadratic in the number of a text's near duplicates.
        """
        with workspace(docs.sparkSession, "jaccard") as store:
            _, classes = self._classes(docs, store)
            ordered = self._ordered_sets(docs, classes, store)
            blocks = self._blocks(ordered, store).withColumnRenamed("block", "group")
            edges = self._links_between(
                blocks.filter("stored"), blocks, ordered, store, False
            )
            for side in ("one", "other"):
                edges = edges.join(
                    classes.select("key", "first_id").toDF(side, f"{side}_id"), side
                )
            scored_pairs = edges.select(
                least("one_id", "other_id").alias("doc_id"),
                greatest("one_id", "other_id").alias("other_id"),
                (col("shared") / col("combined")).alias("similarity"),
            )
            return checkpoint(scored_pairs.distinct())

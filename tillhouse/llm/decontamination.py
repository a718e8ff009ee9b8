"""Find benchmark items inside documents, with built-in expressions only.

Documents are read in windows of about the size of the items. A window whose SimHash fingerprint
is within a Hamming radius of one from an item is a candidate. The stretch of the document that
the whole item would cover is then compared with the item, shingle by shingle.

Windows move in strides, and items are fingerprinted at every offset instead. An item that stands
word for word in a document is thus always found. The windows are not shuffled: the index is
broadcast to them, and a benchmark too large for that is searched in shards, with one pass over the
documents for each.

Edits can move every fingerprint beyond any radius. So one more pass looks up the shingles
themselves, and adds each stretch that holds enough of an item's. No similar stretch is missed.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_min,
    array_position,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    log1p,
    lower,
    max_by,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm import simhash
from tillhouse.llm.expressions import document_key, let
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scratch import Store, checkpoint, workspace

# Window sizes, each about a third above the one before, with the stride that they move in.
_STRIDE_BY_WINDOW_SIZE = {
    size: size // 4 + 1 for size in (1, 3, 5, 7, 11, 15, 21, 27, 35, 47, 63)
}
# The compared stretch has room for one inserted word in so many, at each end.
_WORDS_PER_SLACK_WORD = 10
# About 25 MB, or a thousand items of forty words at the usual radius.
_SHARD_ROWS = 800_000
# More than a similarity can gain by being rounded.
_EPSILON = 1e-8


def _words() -> Column:
    found = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    return transform(found, lambda word: xxhash64(word)).alias("words")


def _window_size(length: Column) -> Column:
    """The largest size of which some window always lies wholly within so many words."""
    size = lit(None)
    for candidate, stride in _STRIDE_BY_WINDOW_SIZE.items():
        size = when(length >= candidate + stride - 1, candidate).otherwise(size)
    return size


def _shingles(words: Column, width: Column) -> Column:
    def hashes(bound: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(bound) - width + 1, lit(1)))
        return transform(starts, lambda i: xxhash64(F.slice(bound, i, width)))

    return let(words, hashes)


def _build_index(items: DataFrame, radius: int) -> DataFrame:
    sized = items.withColumn("size", _window_size(col("length")))
    offsets = explode(sequence(lit(0), col("length") - col("size")))
    return simhash.fingerprints(sized.withColumn("start", offsets)).select(
        explode(simhash.index_keys(radius)).alias("key"),
        col("fingerprint").alias("wanted"),
        col("start").alias("offset"),
        "item",
    )


def _build_probes(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Each window of the sizes that the items need, under each ``key`` of its fingerprint."""
    used = sorted(items.agg(collect_set(_window_size(col("length")))).first()[0])
    shapes = [
        struct(
            lit(size).alias("size"), lit(_STRIDE_BY_WINDOW_SIZE[size]).alias("stride")
        )
        for size in used or [simhash.MAX_WINDOW_SIZE]
    ]
    last = F.size("words") - col("size")
    starts = explode(when(last >= 0, sequence(lit(0), last, "stride")))
    windows = (
        docs.select("doc", _words())
        .select("doc", "words", inline(array(*shapes)))
        .select("doc", "words", "size", starts.alias("start"))
    )
    return simhash.fingerprints(windows).withColumn(
        "key", explode(simhash.probe_keys())
    )


def _find_simhash_candidates(
    docs: DataFrame, items: DataFrame, radius: int, store: Store
) -> DataFrame:
    """Each ``doc`` and ``item`` with the ``first`` word at which the item would begin."""
    probes = _build_probes(docs, items)
    index = store(_build_index(items, radius))
    shards = index.count() // _SHARD_ROWS + 1
    near = bit_count(col("fingerprint").bitwiseXOR(col("wanted"))) <= radius
    first = (col("start") - col("offset")).alias("first")

    def search(shard: int) -> DataFrame:
        part = index.filter(pmod(xxhash64("item", "offset"), lit(shards)) == shard)
        met = lookup_join(probes, part, "key").filter(near)
        return store(met.select("doc", "item", first).distinct())

    return reduce(DataFrame.union, map(search, range(shards)))


def _weighted_shingles(items: DataFrame, shingle_words: int, store: Store) -> DataFrame:
    """Each item's ``shingles``. One that many items have, like their instructions, weighs less."""
    sized = items.withColumn("width", least("length", lit(shingle_words)))
    distinct = array_distinct(_shingles(col("words"), col("width")))
    shingles = sized.withColumn("shingle", explode(distinct))
    weight = log1p(items.count() / count("*"))
    weights = store(shingles.groupBy("shingle").agg(weight.alias("weight")))
    weighted = lookup_join(shingles.drop("words"), weights, "shingle")
    return weighted.groupBy("item", "length", "width").agg(
        sort_array(collect_list(struct("shingle", "weight"))).alias("shingles")
    )


def _find_shingle_occurrences(
    docs: DataFrame, shingles: DataFrame, store: Store
) -> DataFrame:
    """Each ``doc`` and word ``at`` which it has a ``shingle`` of any item."""
    widths = sorted(shingles.agg(collect_set("width")).first()[0]) or [1]
    last = F.size("words") - col("width")
    shingle = xxhash64(F.slice("words", col("at") + 1, col("width")))
    own = (
        docs.select("doc", _words())
        .withColumn("width", explode(lit(widths)))
        .withColumn("at", explode(when(last >= 0, sequence(lit(0), last))))
        .select("doc", "at", shingle.alias("shingle"))
    )
    return store(
        lookup_join(
            own, store(shingles.select("shingle").distinct()), "shingle", "semi"
        )
    )


def _find_fuzzy_candidates(
    docs: DataFrame, weighted: DataFrame, min_similarity: float, store: Store
) -> DataFrame:
    """``doc``, ``item`` and ``first`` of stretches that include every best one similar enough.

    Such a stretch has one of the item's heaviest shingles, as the others do not weigh enough. It
    loses nothing by moving on until it begins with a shingle of the item.
    """
    needed = min_similarity - _EPSILON
    item = Window.partitionBy("item")
    shingles = store(
        weighted.select("item", "length", "width", inline("shingles"))
        .withColumn("share", col("weight") / F.sum("weight").over(item))
        .withColumn(
            "heavy", F.sum("share").over(item.orderBy("share", "shingle")) >= needed
        )
    )
    seen = _find_shingle_occurrences(docs, shingles, store)
    heavy = shingles.filter("heavy").select("shingle", "item")
    suspects = store(
        lookup_join(seen, heavy, "shingle").select("doc", "item").distinct()
    )
    hits = lookup_join(suspects, shingles, "item").join(seen, ["doc", "shingle"])

    # A frame has one size for all items, so places are measured in stretches.
    spare = (col("length") / _WORDS_PER_SLACK_WORD).cast("int")
    place = col("at") / (col("length") + 2 * spare - col("width") + 0.5)
    along = Window.partitionBy("doc", "item").orderBy("place")
    stretch = along.rangeBetween(0, 1)
    return store(
        hits.withColumn("place", place)
        .withColumns(
            {"most": F.sum("share").over(stretch), "end": F.max("at").over(stretch)}
        )
        .withColumn("gains", col("end") > lag("end", 1, -1).over(along))
        .filter(col("gains") & (col("most") >= needed))
        .select("doc", "item", (col("at") + spare).alias("first"))
    )


def _score_candidates(
    docs: DataFrame, candidates: DataFrame, weighted: DataFrame, store: Store
) -> DataFrame:
    """The share of the item's shingle weight that lies at each spot."""
    spots = lookup_join(candidates, weighted.drop("shingles"), "item")
    by_doc = spots.groupBy("doc").agg(
        collect_set(struct("item", "first", "length", "width")).alias("spots")
    )

    def stretch(words: Column, spot: Column) -> Column:
        spare = (spot["length"] / _WORDS_PER_SLACK_WORD).cast("int")
        begin = greatest(spot["first"] - spare, lit(0))
        part = F.slice(words, begin + 1, spot["first"] + spot["length"] + spare - begin)
        found = _shingles(part, spot["width"]).alias("found")
        return struct(spot["item"].alias("item"), begin.alias("begin"), found)

    def total(shingles: Column) -> Column:
        return aggregate(shingles, lit(0.0), lambda so_far, one: so_far + one["weight"])

    stretches = let(
        _words(), lambda words: transform("spots", lambda spot: stretch(words, spot))
    )
    found = lookup_join(docs, store(by_doc), "doc").select("doc", inline(stretches))
    shared = F.filter("shingles", lambda one: array_contains("found", one["shingle"]))
    places = transform(shared, lambda one: array_position("found", one["shingle"]) - 1)
    return lookup_join(found, weighted, "item", keys_from=candidates).select(
        "doc",
        "item",
        (col("begin") + array_min(places)).alias("word"),
        F.round(total(shared) / total(col("shingles")), 9).alias("similarity"),
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = 7,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
) -> DataFrame:
    docs = docs.select(document_key().alias("doc"), "text")
    with workspace(docs.sparkSession, "decontamination") as store:
        worded = benchmark.select("item_id", _words())
        listed = store(worded.withColumn("item", xxhash64("words")))
        items = listed.select(
            "item", "words", F.size("words").alias("length")
        ).distinct()
        items = store(items.filter(col("length") > 0))
        weighted = store(_weighted_shingles(items, shingle_words, store))
        edited = _find_fuzzy_candidates(docs, weighted, min_similarity, store)
        candidates = _find_simhash_candidates(docs, items, radius, store).union(edited)
        similar = _score_candidates(docs, candidates, weighted, store)
        best = max_by(struct("word", "similarity"), struct("similarity", -col("word")))
        verified = store(similar.groupBy("doc", "item").agg(best.alias("best"))).filter(
            col("best.similarity") >= min_similarity
        )
        found = collect_set(struct("item_id", "best.word", "best.similarity"))
        named = lookup_join(verified, listed.drop("words"), "item")
        return checkpoint(named.groupBy("doc").agg(sort_array(found).alias("found")))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """``doc_id``, ``contaminated`` and the ``matches`` of ``benchmark`` items, for each row.

    ``benchmark`` has ``item_id`` and ``text``. A match has the ``item_id``, the ``word`` at which
    its first shared shingle begins (from 0; the first of equally good places) and its
    ``similarity``: the share of the item's shingles found there, each weighted by how rare it is
    in the benchmark. Words are runs of letters and digits, in any case. The settings are
    ``radius`` (7 of 64 bits), ``shingle_words`` (5) and ``min_similarity`` (0.8).

    An item shorter than a shingle must occur whole. Null or wordless texts and items match
    nothing, long ones are searched whole, and repeated rows or null ids are judged by their text.
    """
    rows = docs.select("doc_id", document_key().alias("doc"))
    return lookup_join(
        rows, _find_matches(docs, benchmark, **settings), "doc", "left"
    ).select(
        "doc_id",
        col("found").isNotNull().alias("contaminated"),
        coalesce("found", array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_contamination` finds nothing, unchanged."""
    rows = docs.select(struct("*").alias("row"), document_key().alias("doc"))
    contaminated = _find_matches(docs, benchmark, **settings).select("doc")
    return lookup_join(rows, contaminated, "doc", "anti").select("row.*")

"""Group free-text expense items into spending categories without a predefined taxonomy.

Spanish descriptions put the product type (``kind``) before the brand and packaging, as in ``HARINA
FINA "MOLINO" 25 KG``. Product types are therefore the words that often start a description, plus a
seed list of common cafe supplies. Each item gets the highest-ranked type that appears anywhere in
its description, allowing for typos. A word that mostly co-occurs with other types is treated as a
brand and ranks below them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_prepend,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    length,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    stack,
    struct,
    substr,
    substring,
)

from tillhouse.functions.numbers import money_sum, row_count
from tillhouse.functions.text import folded, words
from tillhouse.operators.finance import expense_totals
from tillhouse.operators.spelling import near_matches
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scratch import checkpoint

UNCATEGORISED = "sin categoria"

# Spanish function words, then unit and packaging terms; none identifies the product.
_STOP_WORDS = """
    a con de del el en la las los para por sin x y
    cc cm g gr granel grs kg l lt ml oz pack paq un und
""".split()
# Treated as packaging when followed by a number, unless they start the description.
_CONTAINERS = (
    "bandeja bidon bolsa botella caja display frasco lata malla paquete pote saco tarro"
)
# Supplies that count as product types even if a brand always precedes them.
_SUPPLIES = """
    aceite agua arroz azucar cacao cafe carne chocolate crema detergente harina huevo huevos jamon
    jugo leche levadura mantequilla margarina mermelada miel pollo queso sal servilletas yogur
""".split()
# A word is a candidate product type if it starts at least 1 in N of the descriptions containing it.
_LEADING_WORD_ONE_IN = 4
# A word is treated as a typo only if the correction is at least this many times as frequent.
_TYPO_FREQUENCY_RATIO = 3


def _normalise_description(item: Column) -> Column:
    """Tokenise a description, dropping numbers, packaging, stop words and text in parentheses."""
    packaging_pattern = (
        rf"(?<=\S)\s++(?:{'|'.join(_CONTAINERS.split())})s?\s*+(?:x|de)?\s*+\d"
    )
    cleaned = regexp_replace(folded(item), rf"\([^()]*+\)?|{packaging_pattern}", " ")
    return array_except(words(cleaned), split(lit(" ".join(_STOP_WORDS)), " "))


def _split_concatenated_words(vocabulary: DataFrame) -> DataFrame:
    """Pair each concatenation of two known words (``_a``) with each of its parts (``_b``)."""
    word, split_pos = col("word_a"), col("cut")
    compounds, parts = (
        vocabulary.toDF(*(f"{name}_{suffix}" for name in vocabulary.columns))
        for suffix in "ab"
    )
    head = substring(word, 1, split_pos)
    tail = substr(word, split_pos + 1)
    splits = (
        compounds.filter(length(word) > 4)
        .withColumn("cut", explode(sequence(lit(2), length(word) - 2)))
        .select("*", stack(lit(2), head, tail, tail, head).alias("word_b", "word"))
    )
    matches = lookup_join(
        lookup_join(splits, parts, "word_b"), vocabulary, "word", "left"
    )
    return matches.filter(col("uses").isNotNull() | col("word").isin(_STOP_WORDS))


def _spelling_corrections(vocabulary: DataFrame) -> DataFrame:
    """Map each ``word`` to its correction, ``meant``: (leading-word count, frequency, name)."""
    typo_matches = near_matches(vocabulary, "word").filter(
        (col("distance") == 0)
        | (col("uses_b") >= col("uses_a") * _TYPO_FREQUENCY_RATIO)
    )
    split_matches = _split_concatenated_words(vocabulary).filter(
        col("uses_b") >= col("uses_a")
    )
    return (
        typo_matches.unionByName(split_matches, allowMissingColumns=True)
        .groupBy(col("word_a").alias("word"))
        .agg(
            F.max(struct("begun_b", "uses_b", col("word_b").alias("name"))).alias(
                "meant"
            )
        )
    )


def _assign_kinds(tokens: DataFrame) -> DataFrame:
    """Assign a ``kind`` to each ``description`` from its checkpointed, spell-corrected tokens."""
    name = col("meant.name")
    is_supply = name.isin(_SUPPLIES)
    is_candidate = is_supply | (
        col("meant.begun_b") * _LEADING_WORD_ONE_IN >= col("meant.uses_b")
    )
    kind_stats = (
        tokens.filter(is_candidate)
        .groupBy("description")
        .agg(collect_set(name).alias("kinds"))
        .select((size("kinds") == 1).alias("alone"), explode("kinds").alias("name"))
        .groupBy("name")
        .agg((2 * count_if("alone") >= row_count()).alias("mostly_alone"))
    )
    with_stats = lookup_join(
        tokens.withColumn("name", name), checkpoint(kind_stats), "name", "left"
    )
    rank = struct(is_candidate & (is_supply | col("mostly_alone")), "meant")
    return with_stats.groupBy("description").agg(max_by("name", rank).alias("kind"))


def _category_names(description_kinds: DataFrame) -> DataFrame:
    """Name each ``kind`` by the words that most of its descriptions share, such as ``sal roca``."""
    kind_sizes = checkpoint(
        description_kinds.groupBy("kind").agg(row_count().alias("size"))
    )
    other_words = array_remove("description", col("kind"))
    word_stats = (
        description_kinds.select(
            "kind", posexplode(array_prepend(other_words, col("kind")))
        )
        .groupBy("kind", "col")
        .agg(row_count().alias("uses"), avg("pos").alias("place"))
    )
    sorted_words = sort_array(collect_list(struct("place", "col")))["col"]
    return checkpoint(
        lookup_join(word_stats, kind_sizes, "kind")
        .filter(col("uses") * 3 > col("size") * 2)
        .groupBy("kind")
        .agg(array_join(sorted_words, " ").alias("category"))
    )


def categorise(items: DataFrame) -> DataFrame:
    """Add a ``category`` column derived from the ``item`` column."""
    normalised_items = checkpoint(
        items.withColumn("description", _normalise_description(col("item")))
    )
    tokens = (
        normalised_items.select("description")
        .distinct()
        .select("description", posexplode("description").alias("place", "word"))
    )
    vocabulary = checkpoint(
        tokens.groupBy("word").agg(
            count_if(col("place") == 0).alias("begun"), row_count().alias("uses")
        )
    )
    corrected = checkpoint(
        lookup_join(tokens, checkpoint(_spelling_corrections(vocabulary)), "word")
    )
    description_kinds = checkpoint(_assign_kinds(corrected))
    with_kind = lookup_join(normalised_items, description_kinds, "description", "left")
    return lookup_join(
        with_kind, _category_names(description_kinds), "kind", "left"
    ).select(coalesce("category", lit(UNCATEGORISED)).alias("category"), *items.columns)


def expense_categories(expenses: DataFrame) -> DataFrame:
    """Return each expense item's category, with entry counts and totals per item and category."""
    items = checkpoint(categorise(expense_totals(expenses)))
    category_totals = items.groupBy("category").agg(
        F.sum("entries").alias("category_entries"),
        money_sum("total").alias("category_total"),
    )
    return lookup_join(items, checkpoint(category_totals), "category")

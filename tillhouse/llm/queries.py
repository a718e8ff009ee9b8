"""Run each operator with its production settings on a directory of corpus tables.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each
as ``<table>.parquet``. The SQL constants are DuckDB reference queries for the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    regexp_extract,
    sha2,
    size,
    when,
)

from tillhouse.llm import (
    decontamination,
    lines,
    page_text,
    pseudonyms,
    toxicity,
    url_rules,
)
from tillhouse.llm.byte_bpe import ByteBpe
from tillhouse.llm.expressions import url_path
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.neighbours import VectorIndex
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.url_rules import ALLOW, BLOCK, ListedRule
from tillhouse.plans.joins import salted_join

# Spark redacts settings with "secret" in their name from its logs.
KEY_SETTING = "spark.tillhouse.pseudonyms.secret"
# Anyone can reverse pseudonyms made with this key. Set your own for any data you share.
DEMO_KEY = "tillhouse demonstration key"

# Curated allow and block rules for hosts and paths.
LISTED_RULES = (
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)

_FOLDS = 5
_QUERY_SAMPLE_INTERVAL = 20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise every document using the key from the session config."""
    key = spark.conf.get(KEY_SETTING, DEMO_KEY)
    return pseudonyms.pseudonymise(
        read_table(spark, data_dir, "documents"), key.encode()
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with the benchmark items it contains."""
    tables = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_contamination(*tables)


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % _FOLDS == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model, holding out a fifth of the labels for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    scored = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return URLs with a verdict from the curated rules, falling back to their document's labels.

    The last number in a path is used as the document id. Toxic and low-quality documents are
    blocked. The join tolerates any skew on that id, and duplicate labels count once.
    """
    url = col("url")
    doc_id = regexp_extract(url_path(url), r"(?<![0-9])([0-9]++)[^0-9]*+$", 1).try_cast(
        "bigint"
    )
    verdict = url_rules.match_listed_rule(url, LISTED_RULES)["verdict"]
    urls = pages.select(url, verdict.alias("verdict"), doc_id.alias("doc_id"))
    should_block = (col("toxic") == 1) | (col("quality") == 0)
    content_verdict = when(should_block, BLOCK).when(~should_block, ALLOW)
    doc_verdicts = (
        labels.select("doc_id", content_verdict.alias("verdict")).dropna().distinct()
    )
    unlisted_urls = urls.filter("verdict IS NULL AND doc_id IS NOT NULL").drop(
        "verdict"
    )
    fallback_verdicts = salted_join(unlisted_urls, doc_verdicts, ["doc_id"], "inner")
    return urls.filter("verdict IS NOT NULL").unionByName(fallback_verdicts)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL using the curated rules, falling back to mined rules."""
    pages = read_table(spark, data_dir, "pages")
    mined_rules = url_rules.mine_rules(
        labelled_urls(pages, read_table(spark, data_dir, "labels"))
    )
    return url_rules.classify_urls(pages, mined_rules, LISTED_RULES)


LISTED_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), rests AS (
    SELECT page_id, CASE WHEN contains(url, '://')
        THEN split_part(split_part(substr(url, instr(url, '://') + 3), '#', 1), '?', 1)
        ELSE '' END AS rest
    FROM pages
), parts AS (
    SELECT page_id,
           translate(split_part(rest, '/', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           substr(rest, length(split_part(rest, '/', 1)) + 1) AS path
    FROM rests
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
FROM parts p LEFT JOIN rules r
  ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines within two edits, or 5% of the length, of an earlier line."""
    return lines.dedupe_lines(read_table(spark, data_dir, "documents"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin().groups(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM reach JOIN sizes USING (doc_id) GROUP BY 1, 2
"""


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex(vectors).search(
        vectors.filter(col("vec_id") % _QUERY_SAMPLE_INTERVAL == 0)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    ids = col("ids")
    encoded = ByteBpe(spark).encode(docs, offsets=False, decoded=True)
    return encoded.select(
        "doc_id",
        size(ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return page_text.main_text(read_table(spark, data_dir, "pages"))

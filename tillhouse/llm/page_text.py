"""Extract the main text of web pages by comparing each with its nearest neighbour on the site.

Each host's pages are sorted by path. A page's lines are aligned with those of the page with the
closest path, and the common lines are treated as the site template. Alignment cannot resolve two
cases, which are classified by markup instead: adverts, menus and comments that vary between pages,
and paragraphs that two articles happen to share.

Only line hashes are sorted and paired, in range partitions, so any skew by host is tolerated.
"""

from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    get,
    length,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.batches import map_values
from tillhouse.llm.expressions import text_or_empty, url_host, url_path, sanitise_utf8
from tillhouse.llm.markup import FURNITURE, PROSE, UNMARKED, visible_lines
from tillhouse.llm.subsequence import lcs_positions
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.ordered import ordered_scan
from tillhouse.plans.scratch import checkpoint

_LINES_SCHEMA = "array<struct<text: string, role: int>>"
# A neighbour is a near-duplicate if it leaves at most this fraction of the other's unshared text.
_DUPLICATE_MAX_UNSHARED_RATIO = 0.2


def template_lines(page: dict, neighbours: list[dict]) -> list[int]:
    """Return the positions of lines ``page`` shares with its nearest non-duplicate neighbour.

    Each page has a ``path`` and the ``hashes`` and ``sizes`` of its lines. Neighbours are ranked by
    longest common path prefix, with ties going to the first.
    """
    ranked = sorted(
        neighbours, key=lambda other: -len(commonprefix([page["path"], other["path"]]))
    )
    alignments = [lcs_positions(page["hashes"], other["hashes"]) for other in ranked]
    total_size = sum(page["sizes"])
    unshared_sizes = [
        total_size - sum(page["sizes"][i] for i in shared) for shared in alignments
    ]
    max_unshared = max(
        (size for size in unshared_sizes if size < total_size), default=0
    )
    candidates = zip(alignments, unshared_sizes, strict=True)
    return next(
        (
            shared
            for shared, size in candidates
            if shared and size > _DUPLICATE_MAX_UNSHARED_RATIO * max_unshared
        ),
        [],
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    url = sanitise_utf8("url")
    parsed = pages.select(
        "page_id",
        "url",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        map_values(text_or_empty("html"), visible_lines, _LINES_SCHEMA).alias("lines"),
    )
    return parsed.withColumn("content", xxhash64("lines"))


def _detect_templates(parsed: DataFrame) -> DataFrame:
    """Return the template line positions (``shared``) per ``host`` and ``content`` hash."""
    summary = struct(
        "path",
        transform("lines", lambda line: xxhash64(line["text"])).alias("hashes"),
        transform(
            "lines",
            lambda line: length(line["text"]) * (line["role"] != FURNITURE).cast("int"),
        ).alias("sizes"),
    )
    summaries = parsed.filter(col("host") != "").select(
        "host", "content", summary.alias("page")
    )
    deduplicated = summaries.groupBy("host", "content").agg(F.min("page").alias("page"))
    with_neighbours = ordered_scan(
        deduplicated.filter(F.size("page.hashes") > 0),
        ["page.path", "content"],
        ["host"],
        previous={"before": "page"},
        following={"after": "page"},
    )
    window = array_compact(array("page", "before", "after"))
    shared = map_values(
        window, lambda pages: template_lines(pages[0], pages[1:]), "array<int>"
    )
    aligned = checkpoint(
        with_neighbours.select("host", "content", shared.alias("shared"))
    )
    return aligned.filter(F.size("shared") > 0)


def main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, ``n_chars`` and ``n_shared_lines`` per row.

    Blocks appear in document order, one per line, with character references decoded and whitespace
    collapsed to single spaces. Null or empty HTML gives empty text, and malformed HTML is parsed on
    a best-effort basis. Duplicate pages and rows get the same text and are never treated as each
    other's template. A page with no host, or the only page on its host, uses markup alone.
    """
    parsed = _parse_pages(pages)
    joined = lookup_join(parsed, _detect_templates(parsed), ["host", "content"], "left")
    shared = coalesce("shared", array())

    def positions(role: int) -> Column:
        masked = transform("lines", lambda line, i: when(line["role"] == role, i))
        return array_compact(masked)

    indices = sort_array(
        concat(positions(PROSE), array_except(positions(UNMARKED), shared))
    )
    text = array_join(transform(indices, lambda i: get("lines", i)["text"]), "\n")
    texts = joined.select(
        "page_id", "url", text.alias("text"), F.size(shared).alias("n_shared")
    )
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        col("n_shared").alias("n_shared_lines"),
    )

"""Replace personal identifiers with format-preserving pseudonyms.

A pseudonym depends only on the key and the value. Equal values therefore stay linked across
documents, layouts and runs, and distinct values stay distinct, without a shuffle or a lookup table
of the original values.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from tillhouse.llm.batches import map_values
from tillhouse.llm.expressions import sanitise_utf8
from tillhouse.llm.feistel import FeistelPermutation
from tillhouse.llm.identifiers import CANDIDATE_PATTERN, get_replacement

_REWRITE_SCHEMA = (
    "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
)
_IDENTIFIER_PREFILTER = re.compile("[0-9@]")


def rewrite_identifiers(
    text: str | None, permute: FeistelPermutation
) -> tuple[str | None, list[tuple]]:
    """Return the text with its identifiers permuted, and each one's kind and span in the new text."""
    if not text or not _IDENTIFIER_PREFILTER.search(text):
        return text, []
    parts, spans, cursor, length_delta = [], [], 0, 0
    for candidate in CANDIDATE_PATTERN.finditer(text):
        if replacement := get_replacement(candidate, permute):
            kind, pseudonym = replacement
            start = candidate.start() + length_delta
            spans.append((kind, start, start + len(pseudonym)))
            parts += text[cursor : candidate.start()], pseudonym
            cursor = candidate.end()
            length_delta = length_delta + len(pseudonym) - len(candidate[0])
    return "".join([*parts, text[cursor:]]), spans


def _rewrite_documents(docs: DataFrame, permute: FeistelPermutation) -> DataFrame:
    rewritten = map_values(
        sanitise_utf8(),
        lambda text: rewrite_identifiers(text, permute),
        _REWRITE_SCHEMA,
    )
    return docs.select("doc_id", rewritten.alias("new")).select(
        "doc_id", "new.text", size("new.spans").alias("n_replaced"), "new.spans"
    )


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id``, the pseudonymised ``text``, ``n_replaced`` and ``spans`` for each row.

    Replaces card numbers (which still pass the Luhn check), other 16-digit numbers, IBANs (with
    new check digits), social security and phone numbers, IPv4 addresses, dates from 1900 to 2099,
    and the local part of e-mail addresses. Values that fail validation, such as 31/02/2020 or
    999.1.1.1, are unchanged. Each span has a kind and zero-based character offsets in the new text.

    Null and empty texts are unchanged, and long texts are searched in full. Duplicate rows and
    rows with a null id each produce their own output row.
    """
    return _rewrite_documents(docs, FeistelPermutation(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymise`. Only the leading zeros of originally unpadded dates may differ."""
    return _rewrite_documents(docs, FeistelPermutation(key, step=-1))

"""Column expressions shared across operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    regexp_extract,
    struct,
    transform,
    translate,
    xxhash64,
)

# Captures the host, path and query of a URL.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark would recompute it in lambdas."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def sanitise_utf8(col_name: str = "text") -> Column:
    """Cast to a string Python can decode, replacing invalid UTF-8 with U+FFFD and keeping nulls."""
    return make_valid_utf8(col(col_name).cast("string"))


def text_or_empty(col_name: str = "text") -> Column:
    """Apply :func:`sanitise_utf8` and replace nulls with the empty string."""
    return coalesce(sanitise_utf8(col_name), lit(""))


def document_key() -> Column:
    """Return a key that sorts by id and distinguishes documents with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("version"))


def _url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Only ASCII letters are lowercased. The result is empty if the URL has no ``://``.
    """
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return _url_part(url, 2)


def url_query(url: Column) -> Column:
    """Extract the query with its leading ``?``, up to ``#``; empty if the URL has no ``://``."""
    return _url_part(url, 3)

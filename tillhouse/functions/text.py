"""Normalise and tokenise product and expense names so models ignore formatting differences."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
)


def folded(text: Column) -> Column:
    """Lowercase ``text`` and strip Spanish accents, whether composed (NFC) or decomposed (NFD)."""
    return translate(regexp_replace(lower(text), r"\p{M}", ""), "áéíóúüñ", "aeiouun")


def words(text: Column) -> Column:
    """Normalise ``text`` with :func:`folded` and return its alphabetic tokens in order."""
    return regexp_extract_all(folded(text), lit(r"\p{L}+"), 0)

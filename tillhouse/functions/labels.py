"""Classify tickets and products into business categories."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import when

# Exclusive end hour of each daypart; the closing daypart covers the remaining hours.
DAYPART_END_HOURS = {"apertura": 10, "manana": 13, "almuerzo": 16, "tarde": 19}
CLOSING_DAYPART = "cierre"
DAYPARTS = (*DAYPART_END_HOURS, CLOSING_DAYPART)

# Maps keywords in the payment text to payment classes, in order of precedence.
PAYMENT_KEYWORDS = {
    "Débito": "Debito",
    "Efectivo": "Efectivo",
    "Crédito": "Credito",
    "Transferencia": "Transferencia",
    "Edenred": "Edenred",
    "Sodexo": "Sodexo",
}
OTHER_PAYMENT = "Otro"
PAYMENT_CLASSES = (*PAYMENT_KEYWORDS.values(), OTHER_PAYMENT)

# The four quadrants of menu engineering.
STAR = "Estrella"
PLOWHORSE = "Caballo de Trabajo"
PUZZLE = "Interrogante"
DOG = "Perro"

# Weekend and weekday labels.
WEEKEND = "Fin de semana"
WORKING_WEEK = "Semana"


def first_match(
    rules: Iterable[tuple[Column, str]], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``default`` if none matches."""
    first_rule, *other_rules = rules
    return reduce(
        lambda acc, rule: acc.when(*rule), other_rules, when(*first_rule)
    ).otherwise(default)


def daypart(
    hour: Column,
    ends: Mapping[str, int] = DAYPART_END_HOURS,
    closing: str = CLOSING_DAYPART,
) -> Column:
    """Map ``hour`` to its daypart. A null hour maps to ``closing``."""
    return first_match(
        ((hour < end_hour, label) for label, end_hour in ends.items()), closing
    )


def payment_class(
    text: Column,
    keywords: Mapping[str, str] = PAYMENT_KEYWORDS,
    other: str = OTHER_PAYMENT,
) -> Column:
    """Classify payment text by keyword. For mixed payments, earlier ``keywords`` take precedence.

    Matching is case- and accent-sensitive.
    """
    return first_match(
        ((text.contains(keyword), label) for keyword, label in keywords.items()), other
    )


def menu_class(popular: Column, dear: Column) -> Column:
    """Return a product's menu-engineering quadrant from its popularity and high-price flags."""
    return when(dear, when(popular, STAR).otherwise(PUZZLE)).otherwise(
        when(popular, PLOWHORSE).otherwise(DOG)
    )


def period_label(is_weekend: Column) -> Column:
    """Map the weekend flag to its report label."""
    return when(is_weekend, WEEKEND).otherwise(WORKING_WEEK)

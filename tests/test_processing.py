"""Test validation, enrichment, summaries and reports against hand-calculated results."""

import datetime

import pytest

from tests.compare import assert_rows_equal
from tests.samples import line, make_ticket
from tillhouse.errors import LayoutError
from tillhouse.operators import daily, menu, reports, validation
from tillhouse.queries import inputs
from tillhouse.schemas import DAILY, ITEMS, PRODUCTS, TRANSACTIONS
from tillhouse.sources.exports import read_export

TICKETS = [
    make_ticket(1, "1000", "08/04/2024 09:59", metodo_pago="Tarjeta Débito"),
    make_ticket(2, "0", "08/04/2024 10:00", metodo_pago="Efectivo, Débito"),
    make_ticket(3, "2500", "13/04/2024 13:00", metodo_pago="Efectivo"),
    make_ticket(4, "3000", "16:00 - 14/04/2024", metodo_pago="Crédito"),
    make_ticket(5, "500", "30/12/2024 19:00", metodo_pago="débito", propina="50"),
    make_ticket(6, "700", "30/12/2024", propina="-"),
    make_ticket(None, "300", "30/12/2024 00:30", metodo_pago="Sodexo Edenred"),
    *(
        make_ticket(8, total, "30/12/2024 12:00")
        for total in ("abc", "-1", "NaN", None)
    ),
]
MENU = {"A": (7, "4500"), "B": (27, "1000"), "C": (4, "2500"), "D": (2, "2000")}
MENU_LINES = [
    line(name, price) for name, (count, price) in MENU.items() for _ in range(count)
]


@pytest.mark.parametrize(
    ("table", "validate"),
    [
        ("pos_tickets", validation.validate_tickets),
        ("pos_lines", validation.validate_lines),
    ],
)
def test_validation_is_idempotent_and_resolves_columns_by_position(
    spark, awkward_dir, table, validate
):
    raw_df = read_export(spark, awkward_dir, table)
    valid_df = validate(raw_df)
    assert_rows_equal(validate(valid_df), valid_df)
    assert_rows_equal(validate(raw_df.toDF(*["Total"] * len(raw_df.columns))), valid_df)
    for bad_layout_df in (raw_df.drop("semana"), raw_df.select("*", "id")):
        with pytest.raises(LayoutError):
            validate(bad_layout_df)


def test_valid_and_rejected_counts_sum_to_input_count(spark, awkward_dir):
    for table, read_valid, get_rejected in (
        ("pos_tickets", inputs.tickets, validation.rejected_tickets),
        ("pos_lines", inputs.lines, validation.rejected_lines),
    ):
        raw_df = read_export(spark, awkward_dir, table)
        assert (
            read_valid(spark, awkward_dir).count() + get_rejected(raw_df).count()
            == raw_df.count()
        )


def test_processed_tables_match_declared_schemas(spark, awkward_dir):
    tickets_df = inputs.tickets(spark, awkward_dir)
    lines_df = inputs.lines(spark, awkward_dir)
    zone = inputs.create_scratch_zone(spark)
    for table, df in (
        (TRANSACTIONS, tickets_df),
        (ITEMS, lines_df),
        (PRODUCTS, menu.product_summary(lines_df)),
        (DAILY, daily.daily_summary(tickets_df)),
    ):
        assert df.dtypes == list(zone.columns(table).items())

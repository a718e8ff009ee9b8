"""Test queries on small synthetic datasets against manually calculated results.

Each example covers the ties, nulls and boundary values of its query. 8 April 2024 was a Monday.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest

from tests.compare import assert_rows_equal
from tests.samples import (
    NEW_YEAR,
    cash_workbook,
    line,
    make_resend,
    sales_workbook,
    make_ticket,
    upload,
    write_exports,
)
from tillhouse.cli import discover_queries


class Example(NamedTuple):
    """Input export tables and the expected query result after applying the ``where`` filter."""

    tables: dict
    expected: list
    ordered: bool = False
    where: str = "true"


def tickets(*rows):
    return {"pos_tickets": rows}


def lines(*rows):
    return {"pos_lines": rows}


def make_sale(total, at="08/04/2024 12:00", **cells):
    return make_ticket(total=str(total), at=at, **cells)


def make_order(opened_at, closed_at, **cells):
    return make_ticket(at=opened_at, fecha_completado=closed_at, **cells)


def april(day, hour=None, minute=0):
    return date(2024, 4, day) if hour is None else datetime(2024, 4, day, hour, minute)


def monday_of_week(week):
    return date(2024, 1, 1) + timedelta(weeks=week)


def hours_after_new_year(hours):
    return NEW_YEAR + timedelta(hours=hours)


def make_item_count(item, seccion, cantidad, total):
    return {"item": item, "seccion": seccion, "cantidad": cantidad, "total": total}


EXAMPLES = {}

EXAMPLES["revenue_by_payment"] = Example(
    tickets(
        make_sale(30, metodo_pago="Efectivo y Débito"),
        *[make_sale(10, metodo_pago="Efectivo")] * 3,
        make_sale(5, metodo_pago="débito"),
        make_sale(0),
        make_sale(-1, metodo_pago="Sodexo"),
    ),
    [("Debito", 30, 1, 16.67), ("Efectivo", 30, 3, 50.0), ("Otro", 5, 2, 33.33)],
    ordered=True,
)
EXAMPLES["revenue_by_daypart"] = Example(
    tickets(
        *(make_sale(1, at) for at in ("00:30", "09:59", "19:00", "24:00", None)),
        *(make_sale(2, at) for at in ("10:00", "12:59", "13:00", "15:59")),
        make_sale(3, "16:00"),
        make_sale(4, "18:59"),
    ),
    [
        ("tarde", 7, 2, 3.5),
        ("almuerzo", 4, 2, 2.0),
        ("manana", 4, 2, 2.0),
        ("cierre", 3, 3, 1.0),
        ("apertura", 2, 2, 1.0),
    ],
    ordered=True,
)
EXAMPLES["revenue_by_weekday"] = Example(
    tickets(
        make_sale(9, None),
        make_sale(9, "14/04/2024"),
        make_sale(4, dia_semana="Martes"),
        make_sale(5),
    ),
    [("Monday", 9, 2, 4.5), ("Sunday", 9, 1, 9.0), (None, 9, 1, 9.0)],
    ordered=True,
)
EXAMPLES["top_sections"] = Example(
    lines(
        line("Té", "10", seccion=" Barra"),
        line(" Té", "10", descuento="3"),
        line("té", "1", descuento="x"),
        *(line(precio="5", seccion=name) for name in (None, "barra", "Horno")),
        *(line(precio="2", seccion=name) for name in ("Z", "Y")),
    ),
    [
        ("Barra", 18, 3, 2),
        ("Horno", 5, 1, 1),
        ("barra", 5, 1, 1),
        (None, 5, 1, 1),
        ("Y", 2, 1, 1),
    ],
    ordered=True,
)
EXAMPLES["headline_kpis"] = Example(
    tickets(make_sale(10, "17:00", metodo_pago="Crédito"), *[make_sale(5, "14:00")] * 2)
    | lines(
        line("Té", "7"),
        line("Pan", "7", seccion=None),
        line("Pan", "7", seccion="Horno"),
    ),
    [(20, 20 / 3, "Credito", 33.33, "almuerzo", "Pan", "Horno")],
)
EXAMPLES["publish_catalog_tables"] = Example(
    tickets(
        make_sale(1, "30/04/2024"),
        make_sale(2, "01/04/2024"),
        make_sale(4, "01/04/2023"),
        make_sale(8, None),
    )
    | lines(line(precio="5", descuento="7")),
    [
        ("transactions", 2024, 4, 2, 3, april(1), april(30)),
        ("transactions", 2023, 4, 1, 4, date(2023, 4, 1), date(2023, 4, 1)),
        ("transactions", None, None, 1, 8, None, None),
        ("items", 2024, 4, 1, -2, april(8), april(8)),
    ],
)

EXAMPLES["expense_ranking"] = Example(
    {
        "pos_expenses": [
            {"item": item, "total": total}
            for item, total in [
                ("SAL", 6),
                (" SAL", -2),
                ("sal", 4),
                (None, 2),
                ("GAS", None),
            ]
        ]
    },
    [
        ("SAL", 2, 4, 1, 0.4),
        ("sal", 1, 4, 1, 0.4),
        (None, 1, 2, 3, 0.2),
        ("GAS", 1, 0, 4, 0.0),
    ],
)
EXAMPLES["monthly_ledger"] = Example(
    tickets(
        make_sale(40, "31/01/2023"),
        make_sale(0, "01/11/2023"),
        make_sale(20, "31/12/2023"),
        make_sale(10, "01/01/2024", iva="2", descuento="x", propina="1"),
        make_sale(99, None),
    ),
    [
        (2023, 1, 1, 40, 0, 0, 0, None, None),
        (2023, 11, 1, 0, 0, 0, 0, None, None),
        (2023, 12, 1, 20, 0, 0, 0, None, None),
        (2024, 1, 1, 10, 2, 0, 1, 0.5, 0.25),
    ],
)
EXAMPLES["weekly_payment_mix"] = Example(
    tickets(
        make_sale(1, "29/12/2024", metodo_pago="Sodexo Edenred"),
        make_sale(2, "30/12/2024", metodo_pago="Efectivo"),
        make_sale(4, "05/01/2025"),
        make_sale(8, None),
    ),
    [
        (2024, 52, date(2024, 12, 23), 0, 0, 0, 0, 1, 0, 0, 1),
        (2025, 1, date(2024, 12, 30), 0, 2, 0, 0, 0, 0, 4, 6),
    ],
)
EXAMPLES["sales_cube"] = Example(
    tickets(make_sale(1, tipo_venta="Mesa"), make_sale(2), make_sale(6, None)),
    [
        (31, None, None, None, None, None, 3, 9, 3.0),
        (30, None, None, None, None, "Mesa", 1, 1, 1.0),
        (30, None, None, None, None, None, 2, 8, 4.0),
        (11, 2024, None, "manana", None, None, 2, 3, 1.5),
        (11, None, None, "cierre", None, None, 1, 6, 6.0),
    ],
    where="level IN (11, 30, 31)",
)
EXAMPLES["daily_rolling_revenue"] = Example(
    tickets(
        make_sale(1, "31/12/2023"),
        make_sale(2, "06/01/2024"),
        make_sale(0, "28/01/2024"),
    ),
    [
        (date(2023, 12, 31), True, 1, 1, 1, 1),
        (date(2024, 1, 6), True, 2, 3, 3, 2),
        (date(2024, 1, 7), False, 0, 2, 3, 2),
        (date(2024, 1, 27), False, 0, 0, 3, 2),
        (date(2024, 1, 28), True, 0, 0, 2, 2),
    ],
    where="day(fecha) IN (6, 7) OR day(fecha) >= 27",
)
# Weekend revenues 4 and 8 have variance 8; weekday revenues 1, 2 and 3 have variance 1.
EXAMPLES["weekend_effect_test"] = Example(
    tickets(
        *(
            make_sale(n, f"{day}/04/2024")
            for n, day in [(4, 13), (8, 14), (1, 10), (2, 11), (3, 12)]
        )
    ),
    [(2, 3, 6.0, 2.0, 4 / math.sqrt(13 / 3), (13 / 3) ** 2 / (16 + 1 / 18))],
)
EXAMPLES["daily_revenue_anomalies"] = Example(
    tickets(
        *(
            make_sale(total, f"{monday_of_week(week):%d/%m/%Y}")
            for week, total in [
                (0, 8),
                (1, 9),
                (2, 11),
                (3, 12),
                (4, 20),
                (5, 5.5),
                (9, 21.99),
            ]
        )
    ),
    [
        (monday_of_week(3), 12, 3, None, "unknown"),
        (monday_of_week(4), 20, 4, 10.0, "high"),
        (monday_of_week(5), Decimal("5.5"), 5, 11.0, "low"),
        (monday_of_week(9), Decimal("21.99"), 5, 11.0, "normal"),
    ],
    where="history_days > 2",
)
EXAMPLES["staffing_heatmap"] = Example(
    tickets(
        *[make_sale(1), make_sale(2, "15/04/2024 12:59")] * 2,
        make_sale(5, "22/04/2024"),
        make_sale(7, "12:00"),
    ),
    [("Monday", 12, 4, 6, 3, 4 / 3, 2, april(8))],
)
EXAMPLES["service_time_percentiles"] = Example(
    tickets(
        *(make_order("08/04/2024 12:00", f"08/04/2024 12:0{n}") for n in range(9)),
        make_order("08/04/2024 12:00", "10/04/2024 12:00"),
        make_order("08/04/2024 12:00", "08/04/2024 11:59"),
        make_order("08/04/2024 12:00", None, tipo_venta="Mesa"),
    ),
    [
        (None, "manana", 11, 10, 291.6, 4, 8, 2880),
        ("Mesa", "manana", 1, 0, None, None, None, None),
    ],
)
EXAMPLES["open_orders_peak"] = Example(
    tickets(
        make_order("08/04/2024 23:00", "09/04/2024 23:00"),
        make_order("08/04/2024 23:00", "09/04/2024 23:01"),
        make_order("08/04/2024 22:50", "08/04/2024 23:00"),
        make_order("09/04/2024 01:00", "09/04/2024 01:01"),
        make_order("11/04/2024 01:00", "11/04/2024 01:00"),
    ),
    [(april(8), 1, 1370, 70), (april(9), 2, 60, 1380)],
)
EXAMPLES["operator_shifts"] = Example(
    tickets(
        make_sale(1, "08/04/2024 22:00", operador="Ana", propina="3"),
        *[make_sale(2, "09/04/2024 02:00", operador=" Ana", descuento="1")] * 2,
        make_sale(4, "09/04/2024 06:01", operador="Ana"),
        make_sale(8, "09/04/2024 06:01", operador="ana"),
        make_sale(16, "09/04/2024", operador="Ana"),
        make_sale(32),
    ),
    [
        ("Ana", april(8, 22), april(9, 2), 3, 5, 2, 3),
        ("Ana", april(9, 6, 1), april(9, 6, 1), 1, 4, 0, 0),
        ("ana", april(9, 6, 1), april(9, 6, 1), 1, 8, 0, 0),
    ],
)

EXAMPLES["vat_check"] = Example(
    tickets(
        *(make_sale(119, iva=iva) for iva in ("19", "20", "21", None)),
        make_sale(3),
        make_sale(238, None),
    ),
    [(2024, 4, 5, 1, 1, 60, 76), (None, None, 1, 1, 0, 0, 38)],
)
EXAMPLES["cash_rounding"] = Example(
    lines(
        *(line("Ley Redondeo", price) for price in ("5", "-4", "-6", "x")),
        line(" Ley Redondeo ", "1", at=None),
        line("ley redondeo", "2"),
    ),
    [(2024, 4, 3, 5, -10, 1), (None, None, 1, 1, 0, 0)],
)
# The overall void rate is 50%, so the void count of nine tickets has a standard deviation of 1.5.
EXAMPLES["operator_exceptions"] = Example(
    tickets(
        *[make_sale("anulado", operador="Ana "), make_sale(1, operador="Sol")] * 9,
        make_sale("anulado"),
    ),
    [("Ana", 9, 9, 0, 3.0, None, True), ("Sol", 9, 0, 0, -3.0, None, False)],
)

EXAMPLES["menu_class_by_month"] = Example(
    lines(
        line("Té", "1", at="31/12/2023"),
        *[line("Té", "1", at="01/01/2024")] * 3,
        line("Pan", "3", at="31/01/2024"),
        line("Pan", "3", at="01/03/2024"),
        line("Pan", at=None),
        line("Pan", seccion=None),
    ),
    [
        (2023, 12, "Té", "Barra", 1, 1, 1.0, 100.0, "Estrella", None),
        (2024, 1, "Té", "Barra", 3, 3, 1.0, 75.0, "Caballo de Trabajo", "Estrella"),
        (2024, 1, "Pan", "Barra", 1, 3, 3.0, 25.0, "Interrogante", None),
        (2024, 3, "Pan", "Barra", 1, 3, 3.0, 100.0, "Estrella", None),
    ],
)
# Seven of twenty lines is exactly the 35% popularity threshold for a section with two products.
EXAMPLES["menu_class_by_section"] = Example(
    lines(
        *[line("Té", "1")] * 7,
        *[line("Café", "2")] * 13,
        line("Pan", "9", seccion="Horno"),
    ),
    [
        ("Barra", "Té", 7, 1.0, 35.0, "Caballo de Trabajo", "Caballo de Trabajo"),
        ("Barra", "Café", 13, 2.0, 65.0, "Estrella", "Caballo de Trabajo"),
        ("Horno", "Pan", 1, 9.0, 100.0, "Estrella", "Interrogante"),
    ],
)
EXAMPLES["product_abc"] = Example(
    lines(
        *(
            line(name, price)
            for name, price in [("a", "80"), ("b", "10"), ("c", "5"), ("d", "-7")]
        ),
        line("c", "5", seccion=None),
    ),
    [
        ("a", "Barra", 80, 1, 0.8, "A"),
        ("b", "Barra", 10, 2, 0.9, "B"),
        ("c", "Barra", 5, 3, 0.95, "B"),
        ("c", None, 5, 4, 1.0, "C"),
        ("d", "Barra", -7, 5, 1.0, "C"),
    ],
)
EXAMPLES["top_products_by_daypart"] = Example(
    lines(
        *(line(name, "1") for name in "ffedcba"),
        line("a", "3", at="09/04/2024"),
        line(at=None),
    ),
    [
        ("Monday", "manana", 1, "f", 2, 2, 2 / 7),
        *(
            ("Monday", "manana", rank, name, 1, 1, 1 / 7)
            for rank, name in enumerate("abcd", 2)
        ),
        ("Tuesday", "cierre", 1, "a", 1, 3, 1.0),
    ],
)
EXAMPLES["product_price_history"] = Example(
    lines(
        *(
            line(precio=price, at=f"{day:02}/04/2024")
            for day, prices in [(1, "56"), (9, "5"), (10, "566"), (11, "0"), (12, "5")]
            for price in prices
        )
    ),
    [
        ("Té", april(1), april(9), 5, 2, None),
        ("Té", april(10), april(10), 6, 1, 5),
        ("Té", april(12), april(12), 5, 1, 6),
    ],
)
# Tea's share of lines is 1/2 at price 100 and 1/4 at 105, exactly the minimum price increase.
_SLOPE = math.log(0.5) / math.log(1.05)
EXAMPLES["price_elasticity"] = Example(
    lines(
        *(
            line(name, "100", at=f"01/0{month}/2024")
            for month in "123"
            for name in ("Té", "Pan")
        ),
        *(line("Té", "105", at=f"01/0{month}/2024") for month in "456"),
        *(line("Pan", "104.99", at=f"01/0{month}/2024") for month in "456" * 3),
    ),
    [("Té", 6, 2, _SLOPE, math.log(0.5) - _SLOPE * math.log(100))],
)
# Revenue rises from 800 to 5,100; the four components sum to that 4,300 across all sections.
EXAMPLES["revenue_bridge"] = Example(
    lines(
        line("Té", "100", at="01/01/2023"),
        line("Sopa", "700", seccion="Cocina", at="01/01/2023"),
        *[line("Té", "150")] * 2,
        line("Pan", "4800", seccion=None),
    ),
    [
        (2024, "Barra", 100, 100, 100, 0, 0, 300),
        (2024, "Cocina", 700, 0, 0, 0, -700, 0),
        (2024, None, 0, 0, 0, 4800, 0, 4800),
    ],
)
# The leftover cent goes to the first product in a 1:1:1 split, and to the larger remainder in 1:2.
EXAMPLES["allocate_ticket_discount"] = Example(
    tickets(
        *(
            make_ticket(id, descuento=cell)
            for id, cell in [(1, "1"), (1, ".5"), (2, "1"), (3, "0")]
        )
    )
    | lines(
        *(line(name, "10") for name in "cba"),
        line("d", "-1"),
        line("a", "0.1", id=2),
        *[line("b", "0.1", id=2)] * 2,
        line(id=3),
    ),
    [
        (1, "a", 10, Decimal("0.34"), Decimal("9.66")),
        (1, "b", 10, Decimal("0.33"), Decimal("9.67")),
        (1, "c", 10, Decimal("0.33"), Decimal("9.67")),
        (2, "a", Decimal("0.1"), Decimal("0.33"), Decimal("-0.23")),
        (2, "b", Decimal("0.2"), Decimal("0.67"), Decimal("-0.47")),
    ],
)
EXAMPLES["section_revenue_by_payment"] = Example(
    tickets(
        *(make_ticket(id, metodo_pago="Efectivo") for id in (1, 1, 2)),
        make_ticket(2),
        make_ticket(3, "-1"),
    )
    | lines(
        *(line("Té", "2", id=id) for id in (1, 1, 2, 3, None)),
        line("Té", "1", seccion=None),
    ),
    [
        ("Barra", "Efectivo", 2, 4, 1),
        ("Barra", "Ambiguo", 1, 2, 1),
        ("Barra", "Sin ticket", 2, 4, 1),
        (None, "Efectivo", 1, 1, 1),
    ],
)

_EDGE_CASE_TOTALS = tickets(
    *(
        make_ticket(total=cell)
        for cell in ("0", "-0.004", "-0.005", None, "1e2147483647")
    )
)
EXAMPLES["quality_gate"] = Example(_EDGE_CASE_TOTALS, [(5, 2, 1, 2, 0.4, True)])
EXAMPLES["validation_yield"] = Example(_EDGE_CASE_TOTALS, [(5, 2)])
EXAMPLES["item_cardinality"] = Example(
    lines(
        *(line(name) for name in ("Té", "té", "", None, "Ley Redondeo")),
        line(" Té", seccion="Barra "),
        line(" Ley Redondeo", seccion=None),
        line("Pan", "x"),
    ),
    [(8, 5, 5, 2, 4, 3, 1)],
)
EXAMPLES["strict_date_check"] = Example(
    tickets(
        *(
            make_ticket(at=at)
            for at in ("31/02/2024 24:00", "24:00", "8/4/2024", "29/02/2024")
        )
    )
    | lines(
        line(at=None),
        line(" Ley Redondeo", at="01/01/2024 12:60"),
        line(None, at="99:99"),
    ),
    [
        ("transactions", 1, "31/02/2024 24:00", "impossible_date"),
        ("transactions", 1, "24:00", "impossible_time"),
        ("transactions", 1, "8/4/2024", "no_date"),
        ("items", 1, "01/01/2024 12:60", "impossible_time"),
    ],
)
EXAMPLES["column_profile"] = Example(
    tickets(
        make_ticket(10, " 5"),
        make_ticket(10, "5"),
        make_ticket(None, "ñ🍊x"),
        make_ticket(-7, None),
    ),
    [
        ("transactions", "id", 4, 1, 0, 2, 3, 2),
        ("transactions", "total", 4, 1, 1, 3, 2, 3),
        ("transactions", "mesa", 4, 4, 0, 0, 0, None),
        ("items", "id", 0, 0, 0, 0, 0, None),
    ],
    where="column_name IN ('id', 'total', 'mesa')",
)
EXAMPLES["repeated_ticket_ids"] = Example(
    tickets(
        *(make_ticket(1, total) for total in ("5", "5", "5.0", "7")),
        *[make_ticket(2, "3"), make_ticket(None)] * 2,
        make_ticket(3),
        make_ticket(3, "anulado"),
    ),
    [(1, 4, 3, 5, 7, 15), (2, 2, 1, 3, 3, 3)],
)
EXAMPLES["reconcile_tickets_lines"] = Example(
    tickets(
        make_ticket(1, subtotal="1"),
        *(make_ticket(id, subtotal=n) for id, n in enumerate("49x5", 1)),
    )
    | lines(*(line(precio="2", id=id) for id in (1, 1, 2, 3, 5, None))),
    [
        (2, "differs", 1, 1, 9, 2, -7),
        (3, "no_subtotal", 1, 1, None, 2, None),
        (4, "no_lines", 1, 0, 5, None, None),
        (5, "no_ticket", 0, 1, None, 2, None),
    ],
)
EXAMPLES["reconcile_item_counts"] = Example(
    lines(line("Té", "4", seccion=None), line("Pan", "3"), line("pan", "1"))
    | {
        "pos_item_counts": [
            *[make_item_count(" Té", None, 0.5, 2)] * 2,
            make_item_count("Pan", "Barra", None, 5),
            make_item_count("Sopa", "Barra", 1.0, None),
            make_item_count(" Ley Redondeo", None, 1.0, 1),
        ]
    },
    [
        ("Té", None, 1.0, 4, 1, 4, 0, "equal"),
        ("Pan", "Barra", 0.0, 5, 1, 3, -2, "differs"),
        ("pan", "Barra", 0.0, 0, 1, 1, 1, "only_lines"),
        ("Sopa", "Barra", 1.0, 0, 0, 0, 0, "only_till"),
    ],
)
EXAMPLES["receipt_number_gaps"] = Example(
    tickets(
        *(
            make_sale(-1, boleta=n)
            for n in ("A-1", " A-003", "A-3", "A-4", "A-200", "a-2", "A-2-1")
        )
    ),
    [("A", 2, 2, 1), ("A", 5, 199, 195)],
)

_VISITS = tickets(
    make_sale(5, "31/12/2023", correo="a@x.example"),
    make_sale(5, "01/02/2024", correo=" A@X.example"),
    make_sale(10, "01/12/2023", correo="b@x.example"),
    make_sale(1, "01/02/2024", correo="c@x.example"),
    make_sale(99, None, correo="c@x.example"),
    make_sale(99, "03/02/2024", correo="no tiene"),
)
EXAMPLES["customer_rfm"] = Example(
    _VISITS,
    [
        ("a@x.example", 2, 2, 10, 2, 4, 2),
        ("b@x.example", 64, 1, 10, 1, 1, 2),
        ("c@x.example", 2, 1, 1, 2, 1, 1),
    ],
)
EXAMPLES["customer_cohorts"] = Example(
    _VISITS,
    [
        (date(2023, 12, 1), 0, 2, 2, 1.0, 15),
        (date(2023, 12, 1), 2, 1, 2, 0.5, 5),
        (date(2024, 2, 1), 0, 1, 1, 1.0, 1),
    ],
)
EXAMPLES["ticket_version_history"] = Example(
    {
        "pos_ticket_resends": [
            make_resend(9, 1, make_ticket(1, "5")),
            make_resend(1, 2, make_ticket(1, "5.0", propina="0")),
            make_resend(2, 3, make_ticket(1, "anulado")),
            make_resend(3, 3, make_ticket(1, None)),
            make_resend(4, 3, make_ticket(1, "5")),
            make_resend(5, 0, make_ticket(None)),
        ]
    },
    [
        (1, 1, 9, 5, 0, "Otro", hours_after_new_year(1), hours_after_new_year(3)),
        (1, 2, 2, None, 0, "Otro", hours_after_new_year(3), hours_after_new_year(3)),
        (1, 3, 4, 5, 0, "Otro", hours_after_new_year(3), None),
    ],
)
# Out-of-order updates: the void arrives in the first run, an older ticket version in the second.
EXAMPLES["job_correct"] = Example(
    tickets(make_ticket(1, "10"), make_ticket(2, "20"))
    | lines(line("Té", "10"))
    | {
        "pos_ticket_resends": [
            make_resend(2, 5, make_ticket(1, "anulado")),
            make_resend(3, 1, make_ticket(1, "11")),
        ],
        "pos_line_resends": [
            line("Pan", "4", at=None, resend_id=2),
            line("Té", "11", resend_id=3),
        ],
    },
    [
        ("transactions", "2024-04", 1, 20, 1),
        ("items", None, 1, 4, 1),
        ("products", "Estrella", 1, 4, 1),
        ("daily", "2024-04", 1, 20, 1),
    ],
)

# The last workbook is intentionally truncated.
_SALES = sales_workbook(
    [make_sale(10, "31/12/2023"), make_sale(30), make_sale(5, None), make_sale(-1)],
    [line(None)],
)
_WORKBOOKS = {
    "pos_workbooks": [
        upload(1, _SALES, "caja.csv"),
        upload(
            2,
            cash_workbook([{"total": 50}, {"total": -8}]),
            "01-03-2024_30-04-2024",
            "caja",
        ),
        upload(3, cash_workbook([{"total": "n/a"}]), "01-02-2024 31-02-2024", "caja"),
        upload(4, _SALES[:99], "cortado"),
    ]
}
EXAMPLES["monthly_cash_flow"] = Example(
    _WORKBOOKS,
    [
        (2023, 12, 1, 10, 0, 0, 10, 10),
        (2024, 4, 1, 30, 2, 42, -12, -2),
        (None, None, 1, 5, 1, 0, 5, None),
    ],
)
_CSV_CONTENT = f"header\n{',' * 12}7{',' * 13}\n\n{',' * 25}\nshort"
EXAMPLES["job_load_uploads"] = Example(
    _WORKBOOKS
    | {"pos_csv_files": [upload(1, _CSV_CONTENT.encode(), "a"), upload(2, b"", "a")]},
    [
        ("xlsx", 1, "caja.csv", "staged", 3, 0, 0, 0, 45, 0, 2),
        ("xlsx", 2, "01-03-2024_30-04-2024", "staged", 0, 0, 0, 2, 0, 42, 0),
        ("xlsx", 3, "01-02-2024 31-02-2024", "staged", 0, 0, 0, 1, 0, 0, 0),
        ("xlsx", 4, "cortado", "rejected", 0, 0, 0, 0, 0, 0, 0),
        ("csv", 1, "a", "staged", 1, 0, 0, 0, 7, 0, 2),
        ("csv", 2, "a", "staged", 0, 0, 0, 0, 0, 0, 0),
    ],
)


def _check_example(spark, name, folder):
    example = EXAMPLES[name]
    result_df = discover_queries()[name](spark, write_exports(folder, **example.tables))
    assert_rows_equal(
        result_df.filter(example.where), example.expected, example.ordered
    )


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    """Run the selected examples concurrently in separate sessions and yield futures by name."""
    items = (item for item in request.session.items if item.module is request.module)
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(
                _check_example, spark.newSession(), name, tmp_path_factory.mktemp(name)
            )
            for name in (item.callspec.params["name"] for item in items)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(checks, name):
    checks[name].result()

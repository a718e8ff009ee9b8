"""Builders for small test exports. All names, contacts and malformed values are synthetic."""

import datetime
import io
import random
import zipfile
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from tillhouse.operators.validation import validate_lines, validate_tickets
from tillhouse.schemas import CASH_SHEETS, SALES_SHEETS, to_ddl
from tillhouse.sources.exports import EXPORT_TABLES, export_path

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}
NEW_YEAR = datetime.datetime(2025, 1, 1)


def make_ticket(id=1, total="1000", at="08/04/2024 12:00", **cells):
    return {"id": id, "total": total, "fecha_ingreso": at, **cells}


def line(
    producto="Té", precio="1000", id=1, seccion="Barra", at="08/04/2024 12:00", **cells
):
    product_fields = {"producto": producto, "seccion": seccion, "precio": precio}
    return {"id": id, "fecha_ingreso": at, **product_fields, **cells}


def make_resend(resend_id, hour_offset, row):
    return {
        "resend_id": resend_id,
        "exported_at": NEW_YEAR + datetime.timedelta(hours=hour_offset),
        **row,
    }


def upload(file_id, content, name="ventas.xlsx", kind="ventas"):
    metadata = {"file_id": file_id, "file_name": name, "kind": kind}
    return {**metadata, "arrived_at": NEW_YEAR, "content": content}


def to_arrow_table(table, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in EXPORT_TABLES[table].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark, table, rows):
    return spark.createDataFrame(
        to_arrow_table(table, rows), to_ddl(EXPORT_TABLES[table])
    )


def write_exports(folder: Path, **tables) -> str:
    """Write all export tables, empty unless rows are given, and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in EXPORT_TABLES:
        pq.write_table(
            to_arrow_table(table, tables.get(table, ())), export_path(folder, table)
        )
    return str(folder)


MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an ``.xlsx`` file from each sheet's row XML and the shared strings XML."""

    def build_relationships_xml(targets):
        relationships = "".join(
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NAMESPACE}/{kind}" Target="{target}"/>'
            for n, (kind, target) in enumerate(targets)
        )
        return f"<Relationships>{relationships}</Relationships>"

    sheet_elements = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    targets = [("worksheet", f"sheets/{n}.xml") for n in range(len(sheets))]
    parts = {
        "_rels/.rels": build_relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": (
            f'<workbook xmlns="{MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheet_elements}</sheets>'
            "</workbook>"
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            [*targets, ("sharedStrings", "/xl/strings.xml")]
        ),
        "xl/strings.xml": f'<sst xmlns="{MAIN_NAMESPACE}">{shared_strings}</sst>',
    }
    for n, rows_xml in enumerate(sheets.values()):
        parts[f"xl/sheets/{n}.xml"] = (
            f'<worksheet xmlns="{MAIN_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def sheet_xml(columns, rows=()) -> str:
    """Build the XML for a title row, a header row and one row per dict, using inline strings."""

    def build_cell_xml(value):
        text = escape(str(value)).replace("\r", "_x000D_")
        return (
            "<c/>" if value is None else f'<c t="inlineStr"><is><t>{text}</t></is></c>'
        )

    table = [
        ["Informe"],
        columns,
        *([row.get(name) for name in columns] for row in rows),
    ]
    return "".join(
        f"<row>{''.join(map(build_cell_xml, values))}</row>" for values in table
    )


def sales_workbook(tickets=(), lines=(), counts=()) -> bytes:
    contents = zip(SALES_SHEETS, (tickets, lines, counts), strict=True)
    return build_workbook(
        {sheet.name: sheet_xml(sheet.columns, rows) for sheet, rows in contents}
    )


def cash_workbook(expenses=()) -> bytes:
    return build_workbook(
        {sheet.name: sheet_xml(sheet.columns, expenses) for sheet in CASH_SHEETS}
    )


def write_uploads_with_edge_case_names(folder: Path) -> dict[str, bytes]:
    """Write workbooks for tickets 1-5 with easily missed names, an empty file and a cash workbook."""
    names = (
        "enero.xlsx",
        "_marzo.xlsx",
        "abril.Xlsx",
        "ventas_caja_2.xlsx",
        ".old/a b%20[1].xlsx",
    )
    files = {
        name: sales_workbook([make_ticket(id)], [line(id=id)])
        for id, name in enumerate(names, 1)
    }
    files |= {
        "vacio.xlsx": b"",
        "gastos.xlsx": cash_workbook([{"item": "GAS", "total": "7"}]),
    }
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return files


_EDGE_CASE_AMOUNTS = (
    *(
        None,
        "",
        " ",
        "0",
        "-0.004",
        "-1",
        "4.500",
        "0.005",
        "+.5",
        "7.",
        " 12\t",
        "1e3",
        "2.5E-1",
    ),
    *(
        "NaN",
        "inf",
        "12d",
        "$4.500",
        "4500,00",
        "anulado",
        "١٢",
        "1e16",
        "9" * 21,
        "\u00a05",
    ),
)
_EDGE_CASE_TIMESTAMPS = (
    *(
        None,
        "",
        "sin registro",
        "31/02/2024 10:00",
        "01/03/2024 24:00",
        "01/03/2024 12:75",
    ),
    *(
        "8/4/2024 10:00",
        "30/12/2024",
        "16:00 - 14/03/2024",
        "02/03/2024 9:05:20",
        "12:30",
    ),
    *("2024-03-04T10:00", "08/09/2024 00:30", "06/04/2024 23:30", "01/01/0000 10:00"),
    "nota\n29/02/2024 23:59 (reabierto 01/03/2024 00:10)",
)
_PRODUCTS = (
    *(
        "Té",
        "Té",
        "Té",
        "Té",
        "Pan",
        "Pan",
        "Café",
        "Tarta",
        "Jugo",
        "Sopa",
        "Kuchen",
        "Zumo 🍊",
    ),
    *(
        " Té",
        "Pan\u00a0",
        "\tCafé\x1f",
        "TÉ",
        "Te\u0301",
        "Pan  doble",
        "Tata",
        "Ñoqui",
        "Ｚumo",
    ),
    *(
        None,
        "",
        "  ",
        "Ley Redondeo",
        " Ley Redondeo ",
        "ley redondeo",
        'Pan, "el"\nbueno',
    ),
)
_SECTIONS = (
    *["Barra"] * 3,
    "Horno",
    "Horno",
    "Cocina",
    " Barra ",
    "barra",
    " ",
    "",
    None,
)
_PAYMENTS = (
    *(
        "Tarjeta de Débito",
        "Efectivo",
        "Efectivo, Débito",
        "Crédito",
        "Transferencia",
        "débito",
    ),
    *("Sodexo Edenred", "Sodexo", "", None),
)
_COMMENTS = (
    None,
    None,
    "",
    " con espacio ",
    'dijo "hola", \\n',
    "a\r\nb\rc\n",
    "#uno",
    "NA",
    '"',
)


def write_edge_case_exports(folder: Path, seed: int = 7) -> str:
    """Write exports with edge-case values, duplicates and a hot key (one id in a third of the rows)."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_amount(*typical_values):
        return (
            choice(_EDGE_CASE_AMOUNTS)
            if rng.random() < 0.25
            else str(choice(typical_values))
        )

    def random_common_fields():
        id = choice(
            [
                7,
                7,
                rng.randrange(120),
                rng.randrange(120),
                rng.randrange(120, 240),
                None,
            ]
        )
        opened_at = datetime.datetime(2023, 11, 1, 8) + datetime.timedelta(
            hours=31 * (id or 0) + choice([0, 0, 0, 4, 24]),
            minutes=choice([0, 0, 0, 1, 59]),
        )
        closed_at = opened_at + datetime.timedelta(
            minutes=choice([-5, 0, 1, 7, 60, 240, 1440, 1441])
        )
        timestamps = [
            (
                choice(_EDGE_CASE_TIMESTAMPS)
                if rng.random() < 0.15
                else f"{timestamp:%d/%m/%Y %H:%M}"
            )
            for timestamp in (opened_at, closed_at)
        ]
        customer_id = rng.randrange(25)
        return {
            "id": id,
            "fecha_ingreso": timestamps[0],
            "fecha_completado": timestamps[1],
            "operador": choice(["Ana", "Ana", " Ana\u2003", "ana", "", None]),
            "correo": choice(
                [
                    f"p{customer_id}@x.example",
                    f" P{customer_id}@X.example",
                    "no tiene",
                    None,
                ]
            ),
            "telefono": choice(
                [
                    f"+999 {customer_id // 2 + choice([0, 1]):07}",
                    "(12) 34",
                    "1234567",
                    None,
                ]
            ),
            "tipo_venta": choice(["Mesa", "Mesa", "MESA", "Reparto", "", None]),
        }

    def random_ticket():
        return {
            **random_common_fields(),
            **{name: random_amount(1000, 2000, 3500) for name in ("total", "subtotal")},
            **{
                name: random_amount(0, 100, 333)
                for name in ("descuento", "propina", "iva")
            },
            "metodo_pago": choice(_PAYMENTS),
            "comentario": choice(_COMMENTS),
            "boleta": choice(
                [
                    f"A-{rng.randrange(300)}",
                    f" b1-{rng.randrange(70):04}\n",
                    "A-" + "9" * 18,
                ]
                + ["A-1-2", "manual", None]
            ),
        }

    def random_line():
        return {
            **random_common_fields(),
            "producto": choice(_PRODUCTS),
            "seccion": choice(_SECTIONS),
            "precio": random_amount(1000, 1000, 1100, 2000, -500),
            "descuento": random_amount(0, 0, 100, 1500),
            "comentario_item": choice(_COMMENTS),
        }

    def generate_with_duplicates(make_row, count):
        rows = [make_row() for _ in range(count)]
        return [*rows, {}, *rng.choices(rows, k=count // 5)]

    def random_total():
        return choice(
            [None, Decimal(0), Decimal("-10.50"), Decimal(1000), Decimal(1000)]
        )

    return write_exports(
        folder,
        pos_tickets=generate_with_duplicates(random_ticket, 500),
        pos_lines=generate_with_duplicates(random_line, 2000),
        pos_ticket_resends=[
            make_resend(n, rng.randrange(9), random_ticket()) for n in range(120)
        ],
        pos_line_resends=[
            {**random_line(), "resend_id": rng.randrange(130)} for _ in range(300)
        ],
        pos_item_counts=generate_with_duplicates(
            lambda: {
                "seccion": choice(_SECTIONS),
                "item": choice((*_PRODUCTS, "Solo en caja")),
                "cantidad": choice([None, 1.0, 232.257, 1e-7]),
                "n_transacciones": choice([None, 3]),
                "total": random_total(),
            },
            80,
        ),
        pos_expenses=generate_with_duplicates(
            lambda: {"item": choice(_PRODUCTS + _COMMENTS), "total": random_total()}, 80
        ),
    )

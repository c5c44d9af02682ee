"""Builders for small test input tables. All names, people and figures are synthetic."""

import json
import zlib
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetmill.sources.datasets import SCHEMAS

START = datetime(2025, 7, 14, 8)
RUN_TIME = datetime(2026, 10, 1)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def stop(*_arguments, **_options):
    raise SimulatedCrash


def at(hours):
    return START + timedelta(hours=hours)


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    """Build a DataFrame from tuples or dicts. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def append_parquet_file(table_dir, rows, schema):
    """Atomically add a Parquet file to a table directory, so streams never see a partial file."""
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, schema), table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def apply(spark, column_func, texts):
    """Apply a column function to each text and return a dict of input to result."""
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_func(df.text)).collect())


def make_html_table(fields):
    rows = "".join(
        f"<tr><th>{field}</th><td>{value}</td></tr>" for field, value in fields.items()
    )
    return f"<table>{rows}</table>"


def parsed(*tables):
    elements = [{"type": "table", "content": html} for html in tables]
    return json.dumps({"document": {"elements": elements}})


def file(path, content, hours=0):
    """Build a row for any of the three file tables."""
    return (path, at(hours), len(content or ""), content)


def sheet(path, fields):
    """Build a parsed document row with one table of labels and values."""
    return file(path, parsed(make_html_table(fields)))


def make_ledger_entry(name, flag, hours, message=None, output=None):
    """Build a ledger row."""
    return (
        name,
        flag,
        output,
        output and output.rpartition(".")[2],
        at(hours),
        message,
    )


def line(source_file, line_no, delivery=0, **overrides):
    """Build a raw day line with valid defaults and optional field overrides."""
    return {
        "source_file": source_file,
        "line_no": line_no,
        "loaded_at": at(delivery),
        "employee_id": "17",
        "site": "North",
        "status": "Approved",
        "submit_date": "07/18/2025 05:10 PM",
        "work_date": "07/14/2025",
        "hours": "8",
        "rate": "20.50",
    } | overrides


def make_silver_line(
    source_file, line_no, employee_id, work_date, hours, rate="10", submitted=None
):
    """Build a silver day line, leaving nullable columns null by default."""
    return {
        "source_file": source_file,
        "line_no": line_no,
        "loaded_at": at(5),
        "employee_id": employee_id,
        "submitted_at": submitted,
        "work_date": work_date,
        "hours": Decimal(hours),
        "rate": Decimal(rate),
    }


_ENCODERS = {
    "Flate": zlib.compress,
    "ASCIIHex": lambda data: data.hex("\n", 40).encode() + b">",
}


def pdf(*pages, filters=()):
    """Build PDF bytes with one content stream per page, applying ``filters`` to the first pages.

    Objects are written in reverse order.
    """
    page_ids = range(5, 5 + 2 * len(pages), 2)
    page_refs = " ".join(f"{page_id} 0 R" for page_id in page_ids)
    objects = [
        b"<</Type/Catalog/Pages 2 0 R>>",
        f"<</Type/Pages/Kids[{page_refs}]/Resources<</Font<</F1 3 0 R/F2 4 0 R>>>>>>".encode(),
        b"<</Type/Font/BaseFont/Courier>>",
        b"<</Type/Font/BaseFont/Courier-Bold>>",
    ]
    for page_id, content, filter_name in zip(
        page_ids, pages, [*filters, *[None] * len(pages)]
    ):
        data = _ENCODERS.get(filter_name, bytes)(content.encode("cp1252"))
        header = f"<</Length {len(data)}{f'/Filter/{filter_name}Decode' if filter_name else ''}>>"
        objects.append(
            f"<</Type/Page/Parent 2 0 R/Contents {page_id + 1} 0 R>>".encode()
        )
        objects.append(header.encode() + b"\nstream\n" + data + b"\nendstream")
    body = b"".join(
        b"%d 0 obj\n%s\nendobj\n" % item for item in [*enumerate(objects, 1)][::-1]
    )
    return b"%PDF-1.4\n" + body + b"trailer\n<</Root 1 0 R>>\n%%EOF\n"


def page(*rows):
    """Build a content stream with cells in columns 130 points apart. A ``*`` prefix means bold."""
    text_ops = []
    for row_index, cells in enumerate(rows):
        for col_index, cell in enumerate(cells):
            text = cell.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")
            text_matrix = f"1 0 0 1 {50 + 130 * col_index} {740 - 14 * row_index} Tm"
            text_ops.append(
                f"/F{1 + text.startswith('*')} 10 Tf {text_matrix} ({text.lstrip('*')}) Tj"
            )
    return "BT\n" + "\n".join(text_ops) + "\nET"

"""Build test ledgers row by row and write them in the accounting system's export format."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cashward.sources.schemas import DATE, LAYOUTS, MONEY, TIME, Layout, get_layouts

_PARSERS = {DATE: date.fromisoformat, TIME: datetime.fromisoformat, MONEY: Decimal}


class Books:
    """In-memory ledger tables. Dates and amounts accept strings; omitted columns are null."""

    def __init__(self):
        self.tables: dict[str, list[SimpleNamespace]] = defaultdict(list)

    @classmethod
    def read(cls, data_dir: str) -> Books:
        books = cls()
        for name, layout in LAYOUTS.items():
            for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist():
                values = {
                    column: row[export_name]
                    for export_name, column, _ in layout.columns
                }
                books.add(layout.table, side=layout.side, **values)
        return books

    def add(self, table: str, **values) -> SimpleNamespace:
        row = SimpleNamespace(side=values.pop("side", None))
        for _, name, data_type in get_layouts(table)[0].columns:
            value = values.pop(name, None)
            needs_parsing = value is not None and data_type in _PARSERS
            setattr(
                row, name, _PARSERS[data_type](str(value)) if needs_parsing else value
            )
        assert not values, f"{table} has no columns {list(values)}"
        self.tables[table].append(row)
        return row

    def find(self, table: str, **filters) -> list[SimpleNamespace]:
        rows = self.tables[table]
        return [row for row in rows if filters.items() <= vars(row).items()]

    def remove(self, table: str, **filters) -> None:
        for row in self.find(table, **filters):
            self.tables[table].remove(row)

    def exported(self, layout: Layout) -> pa.Table:
        rows = self.find(layout.table, side=layout.side)
        columns = {
            export_name: [getattr(row, name) for row in rows]
            for export_name, name, _ in layout.columns
        }
        return pa.table(columns, schema=to_arrow_schema(layout.schema))

    def write(self, data_dir: Path) -> str:
        data_dir.mkdir(exist_ok=True)
        for name, layout in LAYOUTS.items():
            pq.write_table(self.exported(layout), data_dir / f"{name}.parquet")
        return str(data_dir)

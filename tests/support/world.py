"""Row-by-row builders for small source tables. All names, IDs and addresses are synthetic."""

import json
from collections import namedtuple
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet

from tiffin.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(14,2)": pa.decimal128(14, 2),
    "decimal(19,5)": pa.decimal128(19, 5),
}
ARROW_SCHEMAS = {
    table: pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, ddl.split(", "))}
    )
    for table, ddl in SCHEMAS.items()
}
_ROW_TYPES = {
    table: namedtuple(table, schema.names) for table, schema in ARROW_SCHEMAS.items()
}


def at(moment):
    return datetime.fromisoformat(moment) if isinstance(moment, str) else moment


def make_object_id(moment, number=0):
    """Build an ObjectId prefixed with its creation timestamp, as in the source systems."""
    return f"{int(at(moment).replace(tzinfo=UTC).timestamp()):08x}{number:016x}"


def write_rows(table, rows, path):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [row._asdict() for row in rows], ARROW_SCHEMAS[table]
    )
    parquet.write_table(arrow_table, path)


class SourceDataset:
    """In-memory rows for every source table. Helpers timestamp new rows with ``now``."""

    def __init__(self):
        self.tables = {table: [] for table in SCHEMAS}
        self.now = at("2023-03-01")

    def __getitem__(self, table):
        return self.tables[table]

    def add(self, table, *values):
        self[table].append(_ROW_TYPES[table](*values))

    def next_id(self, table):
        return max((row[0] for row in self[table]), default=0) + 3

    def document(self, table, object_id, **fields):
        self.add(
            table,
            object_id,
            self.now,
            json.dumps({"_id": {"$oid": object_id}, **fields}),
        )

    def user(self, user_id, **fields):
        self.document("user_docs", user_id, **fields)

    def restaurant(self, restaurant_id, name, **prices):
        menu = [
            {"_id": key, "name": f"dish {key}", "price": prices[key]} for key in prices
        ]
        self.document("restaurant_docs", restaurant_id, name=name, menu=menu)

    def order(
        self,
        order_id,
        date,
        items,
        status="CLOSED",
        restaurant="r1",
        user="u1",
        **fields,
    ):
        self.document(
            "order_docs",
            order_id,
            date={"$date": f"{at(date).isoformat()}Z"},
            final_status=status,
            restaurant={"id": {"$oid": restaurant}},
            user={"id": {"$oid": user}},
            order_items=[
                dict(zip(("id", "quantity", "price"), item)) for item in items
            ],
            **fields,
        )

    def page(self, poll_id, offset, body):
        text = body if body is None or isinstance(body, str) else json.dumps(body)
        self.add(
            "courier_pages",
            self.next_id("courier_pages"),
            poll_id,
            self.now,
            offset,
            text,
        )

    def couriers(self, **names):
        records = [
            {"_id": courier_id, "name": name} for courier_id, name in names.items()
        ]
        self.page(self.next_id("courier_pages"), 0, records)

    def delivery(
        self,
        delivery_id,
        order,
        time,
        courier="c1",
        rate=5,
        tip="0",
        address="1 Elm St",
    ):
        tip = None if tip is None else Decimal(tip)
        values = (delivery_id, order, courier, address, time, rate, tip)
        self.add("delivery_feed", self.next_id("delivery_feed"), self.now, *values)

    def payment(self, order_id, event_ts=None, account=1, **amounts):
        payments = [
            {"product_id": product_id, "bonus_payment": spent, "bonus_grant": granted}
            for product_id, (spent, granted) in amounts.items()
        ]
        payload = json.dumps(
            {"user_id": account, "order_id": order_id, "product_payments": payments}
        )
        event = (at(event_ts) or self.now, "bonus_transaction", payload)
        self.add("bonus_outbox", self.next_id("bonus_outbox"), *event)

    def sale(
        self,
        order_id,
        date,
        price=1000,
        status="CLOSED",
        restaurant="r1",
        **delivery_kwargs,
    ):
        """Add a single-item order, its payment, and a delivery 30 minutes after the order."""
        self.order(order_id, f"{date} 12:00", [("p1", 1, price)], status, restaurant)
        self.delivery(f"d-{order_id}", order_id, f"{date} 12:30:00", **delivery_kwargs)
        self.payment(order_id, p1=(0, 0))

    def write(self, folder):
        """Write the tables as Parquet files in a new subdirectory and return its path."""
        output_dir = (
            Path(folder) / f"sources-{len(list(Path(folder).glob('sources-*')))}"
        )
        for table, rows in self.tables.items():
            write_rows(table, rows, output_dir / f"{table}.parquet")
        return str(output_dir)


def make_base_dataset():
    """Build a dataset with one user, two restaurants, three couriers and no orders."""
    dataset = SourceDataset()
    dataset.user("u1", name="Ula", login="ula")
    dataset.restaurant("r1", "Ramen", p1=500, p2=250.5)
    dataset.restaurant("r2", "Roti", p3=1000)
    dataset.couriers(c1="O'Neil", c2="Иван", c3="Idle")
    return dataset


def make_five_order_dataset():
    """Build a dataset small enough to verify by hand; o4 has no delivery and o5 no payment."""
    dataset = make_base_dataset()
    dataset.order("o1", "2023-01-10 12:00", [("p1", 2, 500), ("p2", 1, 250.5)])
    dataset.order("o2", "2023-01-10 18:00", [("p1", 1, 500)])
    dataset.order("o3", "2023-01-31 23:50", [("p3", 3, 1000)], "CANCELLED", "r2")
    dataset.order("o4", "2023-02-02 10:00", [("p3", 1, 1000)], restaurant="r2")
    dataset.order("o5", "2023-02-03 10:00", [("p1", 1, 500)])
    dataset.delivery("d1", "o1", "2023-01-10 12:30:00", "c1", 5, "100")
    dataset.delivery("d2", "o2", "2023-01-10 18:30:00", "c1", 3, "20")
    dataset.delivery("d3", "o3", "2023-02-01 00:20:00", "c2", 5, "0")
    dataset.delivery("d5", "o5", "2023-02-03 10:30:00", "c1", 4, "10")
    dataset.payment("o1", p1=(100, 5), p2=(0, 2.5))
    dataset.payment("o2", p1=(0, 25))
    dataset.payment("o3", p3=(0, 0))
    dataset.payment("o4", p3=(0, 0))
    return dataset

"""An in-memory reference model of the warehouse that reprocesses all rows on every run.

Rows are upserted into dictionaries from oldest to newest, so the latest record per key is kept.
"""

from collections import Counter, defaultdict, namedtuple
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

from tests.support import values
from tests.support.values import (
    fit,
    get,
    parse_integer,
    parse_money,
    enumerate_array,
    text,
    time,
)

HISTORY_START = datetime(2022, 1, 1)
OPEN_END = datetime(2099, 12, 31)

Staged = namedtuple("Staged", "key update_ts value")
Line = namedtuple("Line", "quantity price total")
Payment = namedtuple("Payment", "spent granted")
Delivery = namedtuple("Delivery", "key courier address ts rate tip")
Order = namedtuple("Order", "key status restaurant ts user delivery")
Sale = namedtuple("Sale", "order product quantity price total spent granted")


def versions(rows):
    """Return valid document versions, oldest first, breaking ties by ID and then raw JSON."""
    valid_rows = [
        (row.update_ts, row.object_id, row.document)
        for row in rows
        if row.update_ts
        and row.update_ts > HISTORY_START
        and values.parse_json(row.document) is not None
    ]
    return [
        Staged(key, update_ts, values.unwrap_extended_json(values.parse_json(document)))
        for update_ts, key, document in sorted(valid_rows)
    ]


def documents(rows):
    return {version.key: version for version in versions(rows)}


def filter_pages_before_end(pages):
    def is_at_or_after_end(page):
        return any(
            other.poll_id == page.poll_id
            and other.page_offset <= page.page_offset
            and values.parse_json(other.body, list) == []
            for other in pages
        )

    return [page for page in pages if not is_at_or_after_end(page)]


def couriers(pages):
    return {
        text(get(record, "_id")): Staged(
            text(get(record, "_id")), page.fetched_ts, record
        )
        for page in sorted(
            filter_pages_before_end(pages),
            key=lambda page: (page.fetched_ts, page.page_id),
        )
        for record in values.parse_json(page.body, list) or []
        if get(record, "_id") is not None
    }


def get_latest_records(feed):
    sorted_feed = sorted(feed, key=lambda record: (record.fetched_ts, record.record_no))
    return {
        record.delivery_id: record
        for record in sorted_feed
        if record.delivery_id is not None
    }


def deliveries(feed):
    fields = (
        "address",
        "courier_id",
        "delivery_id",
        "delivery_ts",
        "order_id",
        "rate",
        "tip_sum",
    )
    return {
        key: Staged(
            key, record.fetched_ts, {name: getattr(record, name) for name in fields}
        )
        for key, record in get_latest_records(feed).items()
    }


def normalize_staging_rows(rows):
    """Convert warehouse staging rows to the reference model's format."""
    parsed = [
        Staged(row.object_id, row.update_ts, values.parse_json(row.object_value))
        for row in rows
    ]
    assert len({staged.key for staged in parsed}) == len(parsed)
    return {staged.key: staged for staged in parsed}


def validate_delivery(record, known_couriers):
    row = Delivery(
        record.delivery_id,
        record.courier_id,
        record.address,
        time(record.delivery_ts),
        record.rate,
        record.tip_sum,
    )
    is_complete = None not in row and row.courier in known_couriers
    is_valid = is_complete and 1 <= row.rate <= 5 and row.tip >= 0
    return row if is_valid else None


def build_products(restaurants):
    products = {}
    for doc in sorted(restaurants, key=lambda doc: (doc.update_ts, doc.key)):
        for _, item in enumerate_array(get(doc.value, "menu")):
            key, price = text(get(item, "_id")), parse_money(get(item, "price"), 14, 2)
            products[key] = (
                key,
                text(get(item, "name")),
                price,
                doc.update_ts,
                OPEN_END,
                doc.key,
            )
    return {key: row for key, row in products.items() if key is not None}


def parse_order_line(item):
    quantity = parse_integer(get(item, "quantity"))
    price = parse_money(get(item, "price"))
    total = None if None in (quantity, price) else fit(quantity * price, 19, 5)
    return Line(quantity, price, total)


def lines(orders):
    return {
        (order.key, text(get(item, "id"))): parse_order_line(item)
        for order in orders
        for _, item in enumerate_array(get(order.value, "order_items"))
        if get(item, "id") is not None
    }


def payments(outbox):
    transactions = [
        event
        for event in outbox
        if event.id > -1 and event.event_type == "bonus_transaction"
        if event.event_ts and event.event_ts > HISTORY_START
    ]
    latest_payments = {}
    for event in sorted(transactions, key=lambda event: (event.event_ts, event.id)):
        payload = values.parse_json(event.event_value)
        for _, item in enumerate_array(get(payload, "product_payments")):
            key = (text(get(payload, "order_id")), text(get(item, "product_id")))
            latest_payments[key] = Payment(
                parse_money(get(item, "bonus_payment")),
                parse_money(get(item, "bonus_grant")),
            )
    return {key: payment for key, payment in latest_payments.items() if None not in key}


def get_sources_as_of(dataset, cutoff):
    """Return a snapshot of the source tables as of just before the cutoff."""
    tables = dict(dataset.tables)
    if cutoff is not None:
        for name in ("order_docs", "user_docs", "restaurant_docs"):
            tables[name] = [
                row for row in dataset[name] if row.update_ts and row.update_ts < cutoff
            ]
        for name in ("courier_pages", "delivery_feed"):
            tables[name] = [row for row in dataset[name] if row.fetched_ts < cutoff]
        future_ids = [
            row.id
            for row in dataset["bonus_outbox"]
            if row.event_ts and row.event_ts >= cutoff
        ]
        cutoff_id = min(future_ids, default=float("inf"))
        tables["bonus_outbox"] = [
            row for row in dataset["bonus_outbox"] if row.id < cutoff_id
        ]
    return tables


def build_staging_tables(sources):
    """Build each staging table as a dictionary from key to row."""
    valid_ranks = [
        row for row in sources["bonus_ranks"] if None not in row and min(row[2:]) >= 0
    ]
    return {
        "stg_users": documents(sources["user_docs"]),
        "stg_restaurants": documents(sources["restaurant_docs"]),
        "stg_orders": documents(sources["order_docs"]),
        "stg_couriers": couriers(sources["courier_pages"]),
        "stg_deliveries": deliveries(sources["delivery_feed"]),
        "stg_ranks_snapshot": {row.id: row for row in valid_ranks},
        "stg_bonus_users": {row.id: row for row in sources["bonus_users"]},
        "stg_bonus_events": {
            row.id: row for row in sources["bonus_outbox"] if row.id > -1
        },
    }


class ReferenceModel:
    """Expected detail tables, stored as key-to-row dictionaries, and their derived marts."""

    def __init__(self):
        self.tables = defaultdict(dict)
        self.held = Counter()

    def keyed(self, table_name):
        """Return a detail table or mart as a new dictionary from key to row."""
        key_end = {"dm_settlement_report": 3, "dm_courier_ledger": 4}.get(table_name)
        if key_end is None:
            return dict(self.tables[table_name])
        return {(row[0], *row[2:key_end]): row for row in self.rows(table_name)}

    def rows(self, table_name):
        marts = {
            "dm_settlement_report": self._settlements,
            "dm_courier_ledger": lambda: self._ledger(per_order=False),
            "dm_courier_ledger_per_order": lambda: self._ledger(per_order=True),
        }
        rows = (
            marts[table_name]()
            if table_name in marts
            else self.tables[table_name].values()
        )
        return [tuple(row) for row in rows]

    def run(self, dataset, cutoff=None):
        sources, self.held = get_sources_as_of(dataset, cutoff), Counter()
        orders = documents(sources["order_docs"])
        feed = get_latest_records(sources["delivery_feed"])
        self._load_independent(sources, orders.values(), feed.values())
        self._load_orders(orders.values(), feed.values())
        line_payments = payments(sources["bonus_outbox"])
        for (order, product), line in lines(orders.values()).items():
            has_parents = (
                order in self.tables["dm_orders"]
                and product in self.tables["dm_products"]
            )
            sale = Sale(
                order,
                product,
                *line,
                *line_payments.get((order, product), (None, None)),
            )
            if has_parents and None not in sale:
                self.tables["fct_product_sales"][order, product] = sale
            else:
                self.held["fct_product_sales"] += 1
        return self

    def _load_independent(self, sources, orders, feed):
        tables = self.tables
        restaurants = documents(sources["restaurant_docs"]).values()
        for key, _, user in documents(sources["user_docs"]).values():
            tables["dm_users"][key] = (
                key,
                text(get(user, "name")),
                text(get(user, "login")),
            )
        for key, update_ts, doc in restaurants:
            tables["dm_restaurants"][key] = (
                key,
                text(get(doc, "name")),
                update_ts,
                OPEN_END,
            )
        tables["dm_products"].update(build_products(restaurants))
        for key, _, courier in couriers(sources["courier_pages"]).values():
            if get(courier, "name") is not None:
                tables["dm_couriers"][key] = (key, text(get(courier, "name")))
            else:
                self.held["dm_couriers"] += 1
        raw_timestamps = [record.delivery_ts for record in feed] + [
            get(order.value, "date")
            for order in orders
            if get(order.value, "final_status") in ("CLOSED", "CANCELLED")
        ]
        for ts in filter(None, map(time, raw_timestamps)):
            parts = (ts.year, ts.month, ts.day, ts.date(), f"{ts:%H:%M:%S.%f}")
            tables["dm_timestamps"][ts] = (ts, *parts)

    def _load_orders(self, orders, feed):
        tables, delivery_id_by_order = self.tables, {}
        for record in sorted(
            feed, key=lambda record: (record.fetched_ts, record.delivery_id)
        ):
            if row := validate_delivery(record, tables["dm_couriers"]):
                tables["dm_deliveries"][row.key] = row
            else:
                self.held["dm_deliveries"] += 1
            if record.delivery_id in tables["dm_deliveries"]:
                delivery_id_by_order[record.order_id] = record.delivery_id
        for key, _, doc in orders:
            order = Order(
                key,
                text(get(doc, "final_status")),
                text(get(doc, "restaurant", "id")),
                time(get(doc, "date")),
                text(get(doc, "user", "id")),
                delivery_id_by_order.get(key),
            )
            if (
                order.restaurant in tables["dm_restaurants"]
                and order.user in tables["dm_users"]
                and order.ts in tables["dm_timestamps"]
                and order.delivery is not None
            ):
                tables["dm_orders"][key] = order
            else:
                self.held["dm_orders"] += 1

    def _settlements(self):
        daily_sales = defaultdict(list)
        for sale in self.tables["fct_product_sales"].values():
            order = self.tables["dm_orders"][sale.order]
            if order.status == "CLOSED":
                daily_sales[order.restaurant, order.ts.date()].append(sale)
        for (restaurant, day), sales in daily_sales.items():
            total = sum(s.total for s in sales)
            spent = sum(s.spent for s in sales)
            unrounded = (
                total,
                spent,
                sum(s.granted for s in sales),
                total / 4,
                total * 3 / 4 - spent,
            )
            amounts = [fit(amount, 14, 2) for amount in unrounded]
            if None not in amounts:
                name = self.tables["dm_restaurants"][restaurant][1]
                yield restaurant, name, day, len(
                    {sale.order for sale in sales}
                ), *amounts

    def _ledger(self, per_order):
        monthly_subtotals = defaultdict(lambda: defaultdict(Decimal))
        for sale in self.tables["fct_product_sales"].values():
            order = self.tables["dm_orders"][sale.order]
            delivery = self.tables["dm_deliveries"][order.delivery]
            grain_key = (delivery, sale.order, None if per_order else sale.product)
            monthly_subtotals[delivery.courier, order.ts.year, order.ts.month][
                grain_key
            ] += sale.total
        for (courier, year, month), subtotals in monthly_subtotals.items():
            rating_sum = sum(delivery.rate for delivery, *_ in subtotals)
            tips = sum(delivery.tip for delivery, *_ in subtotals)
            total = sum(subtotals.values())
            pay_rate, min_pay = _get_payout_tier(Fraction(rating_sum, len(subtotals)))
            pay = sum(
                max(v * pay_rate, min_pay)
                for v in (subtotals.values() if per_order else [total])
            )
            unrounded = (total, total / 4, pay, tips, pay + tips * Decimal("0.95"))
            amounts = [fit(amount, 14, 2) for amount in unrounded]
            if 2022 <= year < 2500 and all(a is not None and a >= 0 for a in amounts):
                avg_rating = fit(Decimal(rating_sum) / len(subtotals), 4, 2)
                payee = self.tables["dm_couriers"][courier]
                yield *payee, year, month, len(subtotals), amounts[
                    0
                ], avg_rating, *amounts[1:]


def compute_restatements(before, after, mart):
    """Yield each mart row's key, change type, and old and new amounts between two models."""
    old, new = before.keyed(mart), after.keyed(mart)
    for key in old | new:
        if key in old and key in new:
            change_type = "unchanged" if old[key] == new[key] else "updated"
        else:
            change_type = "deleted" if key in old else "inserted"
        yield *key, change_type, *(
            rows[key][-1] if key in rows else None for rows in (old, new)
        )


def build_run_log(dataset, cutoffs, table_names):
    """Yield inserted, updated, deleted, stored and pending row counts per run and table."""
    model = ReferenceModel()
    previous_tables = defaultdict(dict)
    tables_with_pending = (
        "dm_couriers",
        "dm_deliveries",
        "dm_orders",
        "fct_product_sales",
    )
    for run_no, cutoff in enumerate(cutoffs, start=1):
        staged = build_staging_tables(get_sources_as_of(dataset, cutoff))
        model.run(dataset, cutoff)
        for name in table_names:
            old, new = previous_tables[name], (
                staged[name] if name in staged else model.keyed(name)
            )
            updated = sum(old[key] != new[key] for key in old.keys() & new.keys())
            counts = (
                len(new.keys() - old.keys()),
                updated,
                len(old.keys() - new.keys()),
                len(new),
            )
            yield run_no, name, *counts, (
                model.held[name] if name in tables_with_pending else None
            )
            previous_tables[name] = new


def compute_drift(stored, rebuilt, table, amount_column):
    """Yield keys that differ between two models, with drift type, changed columns and amounts."""
    snapshots = stored.keyed(table.name), rebuilt.keyed(table.name)
    for key in snapshots[0] | snapshots[1]:
        old, new = (
            dict(zip(table.columns, snapshot.get(key, ()))) for snapshot in snapshots
        )
        if old != new:
            drift_type = (
                "different" if old and new else "stored_only" if old else "rebuilt_only"
            )
            changed_cols = sorted(
                name for name in old if name in new and old[name] != new[name]
            )
            amounts = old.get(amount_column), new.get(amount_column)
            yield table.name, *_format_key(key), drift_type, ",".join(
                changed_cols
            ) or None, *amounts


def _format_key(key):
    match key:
        case datetime():
            return f"{key:%Y-%m-%d %H:%M:%S.%f}", ""
        case courier, year, month:
            return courier, f"{year}-{month:02d}"
        case first, second:
            return first, str(second)
    return key, ""


def _get_payout_tier(rating):
    for upper_bound, percent, min_pay in (
        ("4", 5, 100),
        ("4.5", 7, 150),
        ("4.9", 8, 175),
    ):
        if rating < Fraction(upper_bound):
            return Decimal(percent) / 100, min_pay
    return Decimal("0.1"), 200

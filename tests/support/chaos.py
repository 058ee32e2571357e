"""Synthetic source data with a high rate of invalid values and edge cases, for fuzz tests.

All data, including the malformed JSON, is generated. Keys are sampled from small pools to produce
version ties, deliveries reassigned to other orders, and late-arriving parent records.
"""

import json
import random
from decimal import Decimal

from tests.support.world import SourceDataset, at, make_object_id

DAYS = [
    at(f"2024-{day}")
    for day in ("01-05", "01-20", "01-27 12:00", "02-10", "02-20", "03-10")
]
NAMES = [
    "Ana",
    "",
    " O'Neil ",
    'Say "hi", \\n',
    "a\r\nb\r",
    "Иван 🛵",
    '{"$oid": "x"}',
    "null",
]
TIMESTAMPS = [f"2024-0{month}-1{day} 12:00:00" for month in (1, 2) for day in range(4)]
BAD_TIMES = [
    None,
    "",
    "soon",
    "2024-02-30 10:00:00",
    "2024-01-10",
    "2024-01-10 12:00:00.1234567",
]
BAD_NUMBERS = [None, "two", "", [1], True, 1e20]
CORRUPTIONS = [
    lambda text: text[: len(text) // 2],
    lambda text: text + " trailing",
    lambda text: text + text,
    lambda text: text.replace('"', "'"),
    lambda text: text.replace(":", "=", 1),
    lambda text: "7",
]


def _make_id(prefix, number):
    """Build an ID. Two in three embed a timestamp, to spread rows across partitions."""
    if number % 3:
        return make_object_id(
            f"2024-0{number % 4 + 1}-01", ord(prefix[0]) << 16 | number
        )
    return f"{prefix}{number}"


class _FuzzRandom(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.08):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def key(self, prefix, cardinality):
        key = _make_id(prefix, self.randrange(cardinality))
        return self.mostly(key, [None, "", key.upper(), f"{key} "], 0.05)

    def wrapped(self, key):
        return {"$oid": key} if key is not None and self.random() < 0.7 else key

    def amount(self):
        valid_amount = self.choice(
            [100, 249.99, "370.00", 0.005, 19.123455, "1e2", 0, 4200]
        )
        return self.mostly(valid_amount, [*BAD_NUMBERS, -9000, 9e11], 0.06)

    def time(self):
        base_ts = self.mostly(self.choice(TIMESTAMPS), ["2019-05-05 05:05:05"], 0.04)
        suffix = self.choice(
            ["", "", "Z", ".000", ".25+03:00", f".{self.randrange(10**6):06d}"]
        )
        return self.mostly(
            base_ts.replace(" ", self.choice(" T")) + suffix, BAD_TIMES, 0.05
        )

    def array(self, make_element, max_length):
        elements = [
            self.mostly(make_element(), [None, 5, []], 0.03) for _ in range(max_length)
        ]
        return self.mostly(
            elements[: self.randint(1, max_length)], [[], None, {}, "none"], 0.05
        )

    def text(self, value):
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        return self.choice(CORRUPTIONS)(text) if self.random() < 0.05 else text


def _generate_user(dice):
    return {
        "name": dice.mostly(dice.choice(NAMES), [None, 7, ["a"]]),
        "login": dice.key("login", 14),
        "device_id": dice.key("login", 14),
        "seen": [{"at": {"$date": dice.time()}, "by": {"$oid": 5}}],
    }


def _generate_restaurant(dice):
    def make_menu_item():
        product_id = dice.wrapped(dice.key("p", 7))
        return {"_id": product_id, "name": dice.choice(NAMES), "price": dice.amount()}

    return {
        "name": dice.mostly(dice.choice(NAMES), [None]),
        "menu": dice.array(make_menu_item, 4),
    }


def _generate_order(dice):
    def make_order_item():
        quantity = dice.mostly(
            dice.choice([1, 2, "3", "+1"]), [*BAD_NUMBERS, 1.5, 2.0, -1], 0.06
        )
        return {
            "id": dice.wrapped(dice.key("p", 7)),
            "quantity": quantity,
            "price": dice.amount(),
        }

    return {
        "date": dice.mostly({"$date": dice.time()}, [dice.time()], 0.3),
        "final_status": dice.mostly(
            "CLOSED", ["CANCELLED", "OPEN", "OPEN", "closed", None], 0.4
        ),
        "restaurant": dice.mostly(
            {"id": dice.wrapped(dice.key("r", 5))}, [None, "r1"], 0.02
        ),
        "user": {"id": dice.wrapped(dice.key("u", 10))},
        "order_items": dice.array(make_order_item, 5),
        "promo": dice.choice([None, {"code": dice.key("code", 3)}]),
    }


def _generate_transaction(dice):
    def make_payment():
        amounts = {"bonus_payment": dice.amount(), "bonus_grant": dice.amount()}
        return {"product_id": dice.key("p", 7), **amounts}

    return {
        "user_id": dice.mostly(dice.randrange(5), [None, "3", "x"]),
        "order_id": dice.key("o", 60),
        "product_payments": dice.array(make_payment, 7),
    }


def _add_random_poll(dataset, dice, poll_id):
    def make_courier():
        return {
            "_id": dice.key("c", 8),
            "name": dice.mostly(dice.choice(NAMES), [None], 0.2),
        }

    for offset in (0, 0, 50, 100, 150):
        body = dice.mostly(
            dice.text(dice.array(make_courier, 3)), [None, "[ ]", '{"error": 1}'], 0.2
        )
        dataset.page(poll_id, offset, body)


def generate_fuzzed_sources(seed):
    dice, dataset = _FuzzRandom(seed), SourceDataset()
    collections = [
        ("user_docs", "u", 10, 5, _generate_user),
        ("restaurant_docs", "r", 5, 2, _generate_restaurant),
        ("order_docs", "o", 60, 25, _generate_order),
    ]
    dataset.add(
        "bonus_outbox",
        -1,
        DAYS[0],
        "bonus_transaction",
        dice.text(_generate_transaction(dice)),
    )
    for poll_id, dataset.now in enumerate(DAYS):
        for table, prefix, num_keys, num_versions, generate_fields in collections:
            for _ in range(num_versions):
                key = _make_id(prefix, dice.randrange(num_keys))
                update_ts = dice.mostly(dataset.now, [None, at("2022-01-01")], 0.03)
                document = dice.text(
                    {"_id": dice.wrapped(key), **generate_fields(dice)}
                )
                for _ in range(dice.mostly(1, [2])):
                    dataset.add(table, key, update_ts, document)
        _add_random_poll(dataset, dice, poll_id)
        for _ in range(35):
            delivery_no = dice.randrange(80)
            dataset.delivery(
                dice.mostly(_make_id("d", delivery_no), [None], 0.02),
                dice.mostly(_make_id("o", delivery_no % 60), [dice.key("o", 60)], 0.25),
                dice.time(),
                dice.key("c", 8),
                dice.mostly(dice.choice([3, 4, 5, 5, 5]), [None, 0, 6], 0.06),
                dice.mostly(dice.choice(["0", "10.05", "99.99"]), [None, "-1"], 0.04),
                dice.mostly(dice.choice(NAMES), [None], 0.03),
            )
        for _ in range(30):
            dataset.add(
                "bonus_outbox",
                dataset.next_id("bonus_outbox"),
                dice.mostly(
                    dataset.now,
                    [None, at("2022-01-01"), DAYS[0], at("2023-01-01")],
                    0.15,
                ),
                dice.mostly("bonus_transaction", [None, "BONUS_TRANSACTION", "other"]),
                dice.mostly(dice.text(_generate_transaction(dice)), [None], 0.02),
            )
    for account_id in range(12):
        dataset.add("bonus_users", account_id, dice.key("u", 12))
    ranks = [
        (-4, "old", 1, 0),
        (0, "", 1, 500),
        (2, None, 1, 0),
        (3, "a", -1, 0),
        (7, "b", 2, 500),
    ]
    for rank_id, name, percent, threshold in [*ranks, (9, "top", 5, 9000)]:
        dataset.add("bonus_ranks", rank_id, name, Decimal(percent), Decimal(threshold))
    dataset.add("bonus_ranks", 11, "draft", None, None)
    for page in dice.sample(dataset["courier_pages"], 20):
        dataset.add("delivery_pages", *page)
    return dataset

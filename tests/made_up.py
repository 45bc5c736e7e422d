"""Small test exports with edge-case rows. All names, reviews, chat turns and malformed replies are synthetic.

Most tables are skewed, with about a third of rows on one hot key. Low-cardinality values make ties and duplicates common.
"""

import json
import math
import random
import uuid
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewlake.sources.exports import SCHEMAS

Rows = list[dict]

SKEWED_CAR_NAME = "Vexo One"
LISTED_NAMES = [
    "Vexo-One",
    "Café GT",
    "",
    " Padded ",
    "O'Hare",
    "Ｗide",
    "\U0001f697 Car",
    *"ABCDEFGHIJKL",
]
UNLISTED_NAMES = ["vexo one", "Café GT", "Padded", "--", "Nowhere"]
WORDS = [
    "snow",
    "Snow",
    "family",
    "tow",
    "quiet",
    "fast",
    "cheap",
    "dogs",
    "city",
    "4x4",
    "café",
    "café",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "?!",
    "Great",
    "great",
    "a, b",
    "{car_msrp} {0} }{",
    'say "hi"\\\n',
    "Ｗ",
    "\U0001f697",
]
LONG_TEXT = "long road " * 900

VALID_REPLY_TEMPLATE = '{"choices": [{"message": {"content": " Fine \\u00e9 "}, "finish_reason": "%s"}], "usage": %s}'
REPLY_BODIES = [
    VALID_REPLY_TEMPLATE
    % ("stop", '{"prompt_tokens": 7, "completion_tokens": 5000000000}'),
    VALID_REPLY_TEMPLATE
    % ("length", '{"prompt_tokens": "7", "completion_tokens": 2.5}'),
    VALID_REPLY_TEMPLATE % ("stop", "null"),
    (VALID_REPLY_TEMPLATE % ("stop", '{"prompt_tokens": 3}'))[:-1],
    VALID_REPLY_TEMPLATE % ("stop", '{"prompt_tokens": 3}') + " and more",
    '{"choices": [{"message": {"content": 12}, "finish_reason": "length"}], "usage": {"prompt_tokens": 1}}',
    '{"choices": [{"message": {"content": ""}}, {"message": {"content": "second"}}]}',
    '{"choices": [], "usage": {"completion_tokens": 4}}',
    "{'choices': [{'message': {'content': 'single quotes'}}]}",
    "<html>busy</html>",
    "[]",
    "",
    None,
]
SEARCH_BODIES = [
    '{"result": {"data_array": [["f1", 0.9], ["f1", 1], ["gone", 1e-3]]}}',
    '{"result": {"data_array": [["f2", 0.9], ["f3"]]}}',
    '{"result": {"data_array": [[7, 0.9]]}}',
    '{"result": {"data_array": [["f2", "0.9"]]}}',
    '{"result": {"data_array": [["f2", 0.9, null]]}}',
    '{"result": {"data_array": [null]}}',
    '{"result": {"data_array": [["f4", 0.5]]}',
    '{"result": {"data_array": []}}',
    '{"result": {"data_array": "f1"}}',
    '{"error": "not ready"}',
    None,
]

START = datetime(2024, 11, 1)


def write_export(data_dir: Path, name: str, rows: Rows) -> None:
    """Append a Parquet file to an export, filling missing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    export_dir = data_dir / f"{name}.parquet"
    export_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), export_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_exports(data_dir: Path, tables: dict[str, Rows]) -> str:
    """Write all exports and return the directory path. Exports missing from `tables` are written empty."""
    for name in SCHEMAS:
        write_export(data_dir, name, tables.get(name, []))
    return str(data_dir)


class EdgeCaseExportGenerator:
    """Generates rows for all exports from a single random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.directions = [
            [self.random.gauss(0, 1) for _ in range(64)] for _ in range(25)
        ]

    def tables(self) -> dict[str, Rows]:
        return {name: getattr(self, name)() for name in SCHEMAS}

    def pick(self, *options):
        return self.random.choice(options)

    def mostly(self, hot_value, *other_values):
        return hot_value if self.random.random() < 1 / 3 else self.pick(*other_values)

    def day(self) -> datetime:
        return START + timedelta(days=self.random.randrange(150))

    def text(self) -> str | None:
        sentence = " ".join(self.random.choices(WORDS, k=self.random.randint(1, 4)))
        return self.pick(sentence, sentence, self.pick(*EDGE_CASE_TEXTS, LONG_TEXT))

    def vector(self) -> list | None:
        direction = self.mostly(*self.directions)
        invalid_vectors = [
            None,
            [],
            [0.0] * 64,
            direction[:32],
            *([value, *direction[1:]] for value in (None, math.nan, -math.inf)),
        ]
        scale = (
            self.pick(1, 4, 0.25, 1 / math.hypot(*direction))
            if direction is not self.directions[0]
            else 1
        )
        return (
            self.pick(*invalid_vectors)
            if self.random.random() < 0.2
            else [scale * entry for entry in direction]
        )

    def resent(self, rows: Rows, *key_columns: str) -> Rows:
        """Simulate redelivery: deduplicate on `key_columns`, add exact duplicates, and randomise the row order."""
        unique_rows = list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )
        delivered_rows = (
            unique_rows
            + self.random.sample(unique_rows, len(unique_rows) // 8)
            + [unique_rows[0]] * (len(unique_rows) // 5)
        )
        self.random.shuffle(delivered_rows)
        return delivered_rows

    def cars(self) -> Rows:
        def make_car() -> dict:
            modified_at = START + timedelta(days=7 * self.random.randrange(20))
            return {
                "id": self.mostly(
                    "c0",
                    *(f"{prefix}{index}" for prefix in "cC" for index in range(1, 12)),
                ),
                "name__c": self.mostly(SKEWED_CAR_NAME, None, *LISTED_NAMES),
                "msrp_c__c": self.pick(
                    Decimal("25000.00"),
                    Decimal("25000.00"),
                    Decimal("12000000.10"),
                    None,
                ),
                "current_inventory_c__c": self.pick(3, 3, 3, 3, 0, -1, None),
                "car_type_c__c": self.pick("SUV", "SUV", "suv", None),
                "primary_competitor_c__c": self.mostly(
                    SKEWED_CAR_NAME, None, "Nowhere", *LISTED_NAMES
                ),
                "color_c__c": "Red",
                "seats_c__c": self.pick(5, 5, None),
                "fuel_type_c__c": self.pick("Diesel", None),
                "mpg_c__c": self.pick(Decimal("30.0"), Decimal("0.0")),
                "systemmodstamp": modified_at,
                "loaded_at": modified_at + timedelta(days=self.pick(0, 0, 1, 10)),
            }

        return self.resent([make_car() for _ in range(60)], "id", "systemmodstamp")

    def car_reviews(self) -> Rows:
        def make_review() -> dict:
            created_at = self.day()
            modified_at = created_at + timedelta(days=self.pick(0, 0, 1))
            delay = self.pick(
                *(timedelta(days=days) for days in (0, 0, 2)),
                timedelta(days=2, microseconds=1),
            )
            return {
                "id": self.mostly(
                    "r0",
                    *(f"{prefix}{index}" for prefix in "rR" for index in range(1, 120)),
                ),
                "car_name__c": self.mostly(
                    SKEWED_CAR_NAME, None, *LISTED_NAMES[:-4], *UNLISTED_NAMES
                ),
                "rating__c": self.pick(
                    None,
                    *map(Decimal, ("1.0", "3.5", "4.0", "4.5", "5.0", "-1.0", "10.0")),
                ),
                "review__c": self.text(),
                "account__c": self.mostly(
                    "a0", None, "", *(f"a{index}" for index in range(9))
                ),
                "createddate": created_at,
                "systemmodstamp": modified_at,
                "loaded_at": modified_at
                + self.pick(delay, delay, delay, timedelta(milliseconds=-1500)),
            }

        return self.resent([make_review() for _ in range(450)], "id", "systemmodstamp")

    def name(self) -> dict:
        first_name = self.mostly("Ana", "ana", "Bo", "Cy ", "x' OR '1'='1", None)
        return {
            "firstname": first_name,
            "lastname": self.pick("O'Neil", "Lee", "Ng", "Roy", None),
        }

    def accounts(self) -> Rows:
        return [
            {
                "id": f"{self.pick('a', 'A')}{index}",
                **self.name(),
                "preferences__c": self.text(),
                "previous_buyer__c": self.pick(True, False, None),
                "systemmodstamp": self.day() + timedelta(days=150),
            }
            for index in range(25)
        ]

    def buyer_requests(self) -> Rows:
        def make_filters() -> dict:
            return {
                "car_type": self.pick(None, None, "SUV", "Boat"),
                "fuel_type": self.pick(None, "Diesel"),
                "max_msrp": self.pick(None, 25000.0),
                "min_seats": self.pick(None, 5),
            }

        return [
            {
                "request_id": 2**60 + index,
                "requested_at": self.day(),
                **self.name(),
                "preference": self.text(),
                "query_vector": self.pick(None, self.vector(), self.vector()),
                "filters": self.pick(None, make_filters(), make_filters()),
            }
            for index in range(50)
        ]

    def feature(self) -> dict:
        return {
            "car_name": self.mostly(SKEWED_CAR_NAME, "Nowhere", *LISTED_NAMES),
            "car_msrp": self.pick(25000.0, 25000.001, 12000000.1, None),
            "car_type": self.pick("SUV", "SUV", "suv", None),
            "car_color": "Red",
            "car_seats": self.pick(5, 5, 2, None),
            "car_fuel_type": self.pick("Diesel", None),
            "car_mpg": Decimal("30.0"),
            "car_review": self.mostly("Great", self.text() or ""),
            "automated_description": self.mostly("snow tow", self.text()),
        }

    def car_features(self) -> Rows:
        self.features = [{"id": f"f{index}", **self.feature()} for index in range(80)]
        return self.features

    def feature_writes(self) -> Rows:
        def make_write() -> dict:
            index = self.mostly(0, *range(60, 100))
            is_delete = self.random.random() < 0.3
            existing_row = self.features[index % len(self.features)]
            row = self.pick(
                existing_row, existing_row | {"car_msrp": 1.0}, self.feature(), {}
            )
            commit_metadata = {
                "commit_version": self.random.randrange(40),
                "committed_at": self.day(),
                "is_delete": is_delete,
            }
            return row | commit_metadata | {"id": f"f{index}"}

        return self.resent([make_write() for _ in range(120)], "id", "commit_version")

    def feature_vectors(self) -> Rows:
        return [
            {"id": f"f{index}", "embedding": self.vector()} for index in range(8, 90)
        ]

    def preference_vectors(self) -> Rows:
        return [
            {"id": f"{prefix}{index}", "embedding": self.vector()}
            for prefix in "aA"
            for index in range(20)
        ]

    def feature_lookups(self) -> Rows:
        ids = [None] * 20 + ["F1"] + [f"f{index}" for index in range(50, 110)]
        return [
            {
                "lookup_id": 2**40 + index,
                "id": self.mostly("f0", *ids),
                "looked_up_at": self.mostly(START, self.day()),
            }
            for index in range(200)
        ]

    def model_replies(self) -> Rows:
        calls = [
            {
                "call_id": 2**40 + index,
                "review_id": self.mostly(
                    "r0", *(f"r{index}" for index in range(1, 60))
                ),
                "called_at": START
                + timedelta(days=self.random.randrange(12), hours=self.pick(0, 23)),
                "http_status": self.pick(200, 200, 200, 429, None),
                "reply_json": self.pick(*REPLY_BODIES),
            }
            for index in range(250)
        ]
        return self.resent(calls, "call_id")

    def chat_turns(self) -> Rows:
        def make_turn() -> dict:
            role = self.pick(
                "user",
                "user",
                "user",
                "assistant",
                "assistant",
                "tool",
                "tool",
                "system",
                "User",
            )
            hits = [[f"f{self.random.randrange(90)}", 0.5] for _ in range(3)]
            body = self.pick(
                json.dumps({"result": {"data_array": hits}}),
                *self.random.sample(SEARCH_BODIES, 2),
            )
            return {
                "session_id": 2**40
                + self.mostly(
                    0, self.random.randrange(1, 8), self.random.randrange(8, 60)
                ),
                "turn": self.random.randrange(300),
                "role": role,
                "content": body if role == "tool" else self.text(),
                "account_id": self.pick(None, None, "a1", "A1", "a2", "A2", "nobody"),
                "sent_at": self.day(),
            }

        return self.resent([make_turn() for _ in range(450)], "session_id", "turn")

    def purchases(self) -> Rows:
        def make_accessories() -> list:
            return self.random.choices(
                [None, "", "mats", "Mats", " mats", "rack", "hitch", "é"],
                k=self.pick(0, 1, 3),
            )

        sales = [
            {
                "purchase_id": 2**40 + index,
                "account_id": self.mostly("a1", None, "A1", "a2", "A2", "nobody", "a3"),
                "request_id": self.pick(None, 2**60 + self.random.randrange(60)),
                "car_name": self.mostly(
                    SKEWED_CAR_NAME, None, *LISTED_NAMES[:-3], *UNLISTED_NAMES
                ),
                "price": self.pick(None, Decimal("19999.99")),
                "accessories": self.pick(None, make_accessories(), make_accessories()),
                "is_cancelled": self.pick(False, False, None, True),
                "purchased_at": self.day(),
            }
            for index in range(200)
        ]
        return self.resent(sales, "purchase_id")

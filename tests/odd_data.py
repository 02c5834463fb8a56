"""Random synthetic inputs covering every data quality issue the exports may contain.

Any optional field, struct, list or list element may be null. Values have low cardinality, so ties
and collisions are common, and the data is skewed: one visitor accounts for a third of the rows.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.samples import hit, product, session, update

# Covers both sides of each window's start date, a two-month gap, a leap day and a DST transition.
DAYS = """
    2024-02-29 2024-04-19 2024-04-20 2024-04-30 2024-05-19 2024-05-20 2024-06-30 2024-10-05
    2024-11-19 2024-11-20 2024-12-31 2025-01-01 2025-02-18 2025-02-19 2025-03-09 2025-03-31
    2025-04-01 2025-05-20 2025-05-23
""".split()
PATHS = [
    "/",
    "/a",
    "/a/b?c=1",
    "/a?b",
    "//a",
    "x/y",
    "",
    "/?x",
    "/Ü",
    "/🌿",
    "/￮",
    "/z\n",
]
SKUS = ["A", "a", "B", "B ", "C", "D", "E", "F", "G", "", "🌿", "￮"]
NAMES = [
    "Mug",
    " mug ",
    "MUG",
    "Été",
    "ÉTÉ",
    "Cap",
    "(not set)",
    "(Not Set)",
    "",
    "  ",
    "Pen\t",
]
AMOUNTS = [
    0,
    1,
    999_999,
    1_005_000,
    12_340_000,
    50_000_000,
    -7_500_000,
    123_456_789_012,
]
TEXTS = [
    "",
    " ",
    "plain ",
    'say "hi"',
    "back\\slash",
    "two\nlines\r",
    "tab\t",
    "é🌿 ",
    "null",
]
SNAPSHOTS = [datetime(2024, month, 10, 2, 30, 5) for month in (1, 3, 6, 8, 11)]


class DirtyDataGenerator(Random):
    def maybe(self, value, probability: float = 0.88):
        return value if self.random() < probability else None

    def any_of(self, *options):
        return self.maybe(self.choice(options))

    def with_holes(self, row: dict) -> dict:
        """Return a copy of the row with struct and list fields randomly set to null."""
        return {
            name: self.maybe(value, 0.95) if isinstance(value, (dict, list)) else value
            for name, value in row.items()
        }

    def entry(self) -> dict | None:
        sku_index = self.randrange(len(SKUS))
        entry = product(
            self.maybe(SKUS[sku_index]),
            product_name=self.any_of(
                NAMES[sku_index % len(NAMES)], f"Name {sku_index // 2}"
            ),
            product_category=self.any_of("Home", "home", ""),
            product_variant=self.any_of("S", "L"),
            product_brand=self.any_of("Acme"),
            quantity=self.any_of(0, 1, 1, 2, 40, -1),
            price_micros=self.any_of(*AMOUNTS),
            line_micros=self.any_of(*AMOUNTS),
        )
        return self.maybe(entry, 0.97)

    def one_hit(self, number: int) -> dict | None:
        hit_row = hit(
            hit_number=self.any_of(number, number, 1),
            hit_time=self.any_of(
                number * 1000, number * 7919, 0, 1_800_000, 1_800_001, 86_400_000
            ),
            hit_type=self.any_of("PAGE", "PAGE", "PAGE", "EVENT", "page"),
            is_entrance=self.any_of(True, False),
            is_exit=self.any_of(True, False),
            page_path=self.any_of(*PATHS),
            page_title=self.any_of("Home", "home"),
            hostname=self.any_of("shop.example"),
            search_keyword=self.maybe(self.choice(NAMES), 0.3),
            action_type=self.any_of(*"01223334566677", "23", ""),
            transaction_id=self.any_of("T1", "t1", "T2", ""),
            order_micros=self.any_of(*AMOUNTS),
            tax_micros=self.any_of(*AMOUNTS),
            shipping_micros=self.any_of(*AMOUNTS),
            products=[self.entry() for _ in range(self.randrange(4))],
        )
        return self.maybe(self.with_holes(hit_row), 0.97)

    def row(self, user: str, visit: int, day: str) -> dict:
        source, medium = self.choice(
            [
                ("(direct)", "(none)"),
                ("a-b", "c"),
                ("a", "b-c"),
                ("Find", "cpc"),
                ("find", ""),
            ]
        )
        session_row = session(
            user,
            visit,
            day,
            *(self.one_hit(i + 1) for i in range(self.choice([0, 1, 3, 6, 14]))),
            second=self.choice([0, 0, 1800, 3601, 9000, 86_399]),
            visit_number=self.any_of(1, 2, 9, -1),
            visits=self.any_of(1),
            total_hits=self.any_of(0, 1, 3, 6),
            pageviews=self.any_of(0, 1, 2, 7, -3),
            bounces=self.any_of(0, 1),
            time_on_site=self.any_of(0, 10, 33, 600, -5),
            transactions=self.maybe(self.choice([0, 1, 2, -1]), 0.5),
            revenue_micros=self.maybe(self.choice(AMOUNTS), 0.5),
            new_visits=self.any_of(1),
            source=self.maybe(source),
            medium=self.maybe(medium),
            campaign=self.any_of("not set", "not set", "(not set)"),
            ad_content=self.any_of("not set"),
            keyword=self.any_of("mug", "cap"),
            ad_network_type=self.any_of("Search"),
            is_direct=self.any_of(True, False),
            browser=self.any_of("Owl"),
            operating_system=self.any_of("Pane"),
            is_mobile=self.any_of(True),
            device_category=self.any_of("desktop", "desktop", "mobile"),
            country=self.any_of("Ys", "Ys", "Ünland"),
            city=self.any_of("(not set)"),
        )
        return self.with_holes(session_row)

    def keys(self, count: int) -> list[tuple[str, int, str]]:
        """Generate distinct row keys, including sessions that span midnight."""
        keys = set()
        while len(keys) < count:
            is_hot_key = self.random() < 1 / 3
            user = (
                "007"
                if is_hot_key
                else str(self.randrange(70) * 10 ** self.choice([0, 0, 0, 20]))
            )
            visit = self.randrange(200 if is_hot_key else 5)
            day = self.choice(DAYS)
            keys.add((user, visit, day))
            if self.random() < 0.1:
                keys.add(
                    (user, visit, str(date.fromisoformat(day) + timedelta(days=1)))
                )
        return sorted(keys)

    def listing(self) -> dict:
        rating = {"rate": self.any_of(3.0, 4.1), "count": self.any_of(0, 120)}
        return {
            "id": self.any_of(7, *range(25), 2**62),
            "title": self.any_of(*NAMES[:4], "Unsold"),
            "price": self.any_of(0.0, 64.0, 109.95, 109.95, 0.1 + 0.2, 1e21, -1.0),
            "description": self.any_of(*TEXTS),
            "category": self.any_of("home", "toys & games"),
            "image": self.any_of("https://shop.example/1.png"),
            "rating": self.maybe(rating),
        }

    def body(self) -> str | None:
        """Generate a catalog response body, deliberately corrupted in most cases."""
        wrong_types = {
            "id": "7",
            "title": 5,
            "price": "9.5",
            "image": ["x"],
            "rating": "good",
        }
        invalid_items = [
            None,
            3,
            "text",
            [],
            {},
            wrong_types,
            {"id": 1.5, "price": 3, "extra": {"a": 1}},
        ]
        items = [self.listing() for _ in range(3)] + self.sample(invalid_items, 2)
        text = json.dumps(
            items, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )
        malformed = [
            text[:-9],
            text + " x",
            text + text,
            "<html>",
            "",
            " [ ] ",
            "null",
            '{"id": 1}',
        ]
        return self.any_of(text, text, f"\n {text}\n", *self.sample(malformed, 3))

    def line(self, row: dict) -> str:
        """Serialize a session as a JSON line, deliberately corrupting it at random."""
        schema_violations = [
            *({"fullVisitorId": value} for value in (None, 7)),
            *({"visitId": value} for value in (None, "7", 1.5, 2**63, True)),
            *(
                {"date": value}
                for value in (None, 20250528, "20250230", "2025528", "2025-5-8")
            ),
            *({"hits": value} for value in ("none", {}, [1, None])),
            {"totals": "many", "unknown": [1]},
        ]
        text = json.dumps(row, ensure_ascii=self.random() < 0.5)
        malformed = [text[:-1], text + "}", f"[{text}]", "", "  ", "null", '"text"']
        invalid_line = json.dumps(row | self.choice(schema_violations))
        return self.choice(
            [text, f" {text} ", invalid_line, invalid_line, self.choice(malformed)]
        )


def generate_inputs(seed: int = 1) -> dict[str, list[dict]]:
    """Generate unordered rows for all five input tables."""
    generator = DirtyDataGenerator(seed)
    keys = generator.keys(600)
    sessions = [generator.row(*key) for key in keys]
    sessions += generator.choices(sessions, k=60)
    generator.shuffle(sessions)

    update_keys = generator.choices(
        generator.sample(keys, 40) + generator.keys(30), k=140
    )
    run_times = [datetime(2025, 3, day, 2, 30) for day in (8, 9, 10)]
    return {
        "web_sessions": sessions,
        "session_updates": [
            update(
                update_id, f"2025-06-0{generator.randint(1, 3)}", generator.row(*key)
            )
            for update_id, key in enumerate(update_keys)
        ],
        "session_lines": [
            {
                "line_id": line_id,
                "file_name": f"{line_id % 3}.json",
                "line": generator.line(row),
            }
            for line_id, row in enumerate(generator.choices(sessions[:40], k=200))
        ],
        "catalog_fetches": [
            {
                "fetch_id": fetch_id,
                "run_at": generator.choice(run_times),
                "http_status": generator.any_of(200, 200, 200, 304, 399, 400, 503),
                "body": generator.body(),
            }
            for fetch_id in range(90)
        ],
        "catalog_snapshots": [
            {
                "line_id": line_id,
                "snapshot_at": generator.choice(SNAPSHOTS),
                **generator.listing(),
            }
            for line_id in range(150)
        ],
    }

"""Small tables of edge-case values. All rows, including the corrupt ones, are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starfold.queries.common import NOW
from starfold.schema import BUSINESSES, SCHEMAS

USER_IDS = [-(2**62), -96, -7, 0, *range(1, 60), 97, 98, 99, 2**62]
MOVIE_IDS = [-3, 0, *range(1, 30), 2**40]
BAD_RATINGS = [None, math.nan, math.inf, -math.inf, -0.5, 5.5, 3.3, 5 / 9, 0.0]
BAD_TIMESTAMPS = [None, -1, 0, NOW, NOW + 1, NOW * 1000]
TEXTS = [
    None,
    "",
    " ",
    "\\N",
    "a,b",
    "100%",
    "back\\",
    "two\nlines\r\t",
    '"q"',
    "Ünï 🎬",
    "x" * 21,
]
CATEGORIES = [
    "Food",
    "Specialty Food",
    "Bakeries",
    "Buffets",
    "Gardeners",
    "food ",
    "",
    None,
]
CITY_LOCATIONS = [
    ("Sarvane", 33.35, -111.91),
    ("Dateline", -16.5, 180.0),
    ("Pole", 89.998, 20.0),
    ("Opposite", -33.3482589, 68.0911654),
]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(SCHEMAS[name])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to a directory. Tables not provided are written empty."""
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    gen = _RandomDataGenerator(seed)
    genres = [
        "Comedy  ",
        "Comedy",
        "Romance",
        "comedy",
        " Romance",
        None,
        None,
        "x" * 21,
        "Unused",
    ]
    similar_user_ratings = [
        (userid, movieid, 1.0, 0) for userid in (-7, 99) for movieid in range(900, 940)
    ]
    ratings = gen.rows(
        1500, lambda: (gen.user(), gen.movie(), gen.rating(), gen.time())
    )
    return {
        "users": [(userid, gen.choice(TEXTS)) for userid in USER_IDS],
        "movies": [(movieid, gen.choice(TEXTS)) for movieid in [*MOVIE_IDS, 500, 501]],
        "taginfo": list(
            enumerate(["Fun", " fun ", "ÜBEL", "übel", "", None, "y" * 256])
        ),
        "genres": list(enumerate(genres)),
        "ratings": ratings + similar_user_ratings,
        "tags": gen.rows(
            200, lambda: (gen.user(), gen.movie(), gen.small_id(), gen.time())
        ),
        "hasagenre": gen.rows(60, lambda: (gen.movie(), gen.small_id())),
        "rating_inserts": gen.with_repeats(
            [gen.request(3 * n - 20) for n in range(300)]
        ),
        "rating_lines": [(5 * n - 9, gen.rating_line()) for n in range(203)],
        "dump_lines": [(2 * n, *gen.dump_line()) for n in range(600)],
        "businesses": [gen.business(n - 5) for n in range(240)],
        "business_docs": [(3 * n, gen.document()) for n in range(200)],
    }


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.1 else default

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def rows(self, count, row_factory):
        return self.with_repeats([row_factory() for _ in range(count)])

    def user(self):
        return self.mostly(self.choice(USER_IDS), [None, 777, 10, 10])

    def movie(self):
        return self.mostly(
            self.choice(MOVIE_IDS[: self.choice([5, 12, 40])]), [None, 888]
        )

    def small_id(self):
        return self.mostly(self.randrange(8), [None, 99])

    def rating(self):
        return self.mostly(min(self.randrange(16) / 2, 5.0), BAD_RATINGS)

    def time(self):
        return self.mostly(NOW - self.randrange(60) * 1_300_000, BAD_TIMESTAMPS)

    def request(self, insert_id):
        event_ts = (
            NOW
            - self.randrange(12) * 86_400 * self.randrange(2)
            - self.randrange(12) * 900
        )
        epoch_offset = timedelta(
            seconds=event_ts + self.choice([-0.6, -0.5, 0.499999, 0.5, 9000])
        )
        edge_case_times = [
            datetime(1969, 12, 31, 23, 59, 58, 500_000),
            datetime(2024, 3, 10, 2, 30),
        ]
        received_at = self.mostly(datetime(1970, 1, 1) + epoch_offset, edge_case_times)
        movieid = 500 if self.random() < 0.1 else self.movie()
        ts_fields = self.mostly(event_ts, BAD_TIMESTAMPS), self.random() < 0.8
        return insert_id, self.user(), movieid, self.rating(), *ts_fields, received_at

    def rating_line(self):
        rating = self.choice(
            ["0", "1.5", "3", "3.0", "3.25", "4.5", "4.50", "5", "5.5", "-1"]
        )
        line = f"{self.choice(['1', '01', '2', '-3'])}::{self.randrange(9)}::{rating}::{2**33}"
        malformed = [
            "",
            "1",
            line + " ",
            line + "::1",
            "1::2::NaN::4",
            "1::2::3.::4",
            "1:::2::3::4",
        ]
        return self.mostly(
            line, [*malformed, "１::2::3::4", f"{10**18}::2::3::4", line + " "]
        )

    def dump_line(self):
        def random_id():
            edge_cases = ["\\N", "", "07", "-0", "x", "\\1", "1.0", "40"]
            return self.mostly(str(self.randrange(12)), edge_cases)

        texts = ["Comedy ", "Romance", "", "z" * 21, "a%b"]
        texts += ["a\\%b", "\\N", "\\\\N", "\\\\\\n", "end\\"]
        text = self.choice(texts)
        rating = self.mostly(str(self.randrange(11) / 2), ["\\N", "5.5", "1e0"])
        ts = self.mostly("1000", ["\\N", "-1", str(NOW + 1)])
        fields_by_table = {
            "ratings": [random_id(), random_id(), rating, ts],
            "tags": [random_id(), random_id(), random_id(), ts],
            "hasagenre": [random_id(), random_id()],
        }
        table = self.choice(
            [*fields_by_table] * 3 + ["users", "movies", "taginfo", "genres", "notes"]
        )
        return table, "%".join(fields_by_table.get(table, [random_id(), text]))

    def business(self, business_id):
        city, latitude, longitude = self.choice(CITY_LOCATIONS)
        latitude = min(latitude + round(self.gauss(0, 0.005), 4), 90.0)
        longitude = (longitude + round(self.gauss(0, 0.005), 4) + 180) % 360 - 180
        bad_coords = [
            (None, 1.0),
            (0.0, 0.0),
            (0.0, 0.0),
            (math.nan, 1.0),
            (91.0, 0.0),
            (1.0, math.inf),
        ]
        categories = self.mostly(self.choices(CATEGORIES, k=self.randrange(4)), [None])
        return (
            business_id,
            self.mostly(
                self.choice(["Crumb", " CRUMB ", "Café $5", "CAFÉ $5"]), [None, " "]
            ),
            self.mostly("1 Main St, Unit 2", [None]),
            self.mostly(city, [None, "", city.upper(), f" {city}"]),
            self.mostly(self.choice(["ZV", "QQ"]), [None, "", "zv"]),
            *self.mostly((latitude, longitude), bad_coords),
            categories,
        )

    def document(self):
        record = dict(
            zip(BUSINESSES.fieldNames(), self.business(self.randrange(200, 280)))
        )
        for name, value in list(record.items()):
            if self.random() < 0.03 or (
                isinstance(value, float) and not math.isfinite(value)
            ):
                del record[name]
            elif self.random() < 0.05:
                edge_cases = [
                    7,
                    7.0,
                    "7",
                    2**63,
                    True,
                    ["Food", 1],
                    {"city": "Sarvane"},
                ]
                record[name] = self.choice(edge_cases)
        text = json.dumps(record, ensure_ascii=self.random() < 0.5)
        escaped = text.replace("Sarvane", "S\\u0061rvane")
        edge_cases = [text[:-1], text + "x", f"[{text}]", "", "{}"]
        return self.mostly(self.choice([text, escaped]), edge_cases)

"""Table schemas and the movie database's integrity constraints. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MIN_RATING = 0.0
MAX_RATING = 5.0

BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()


def struct(**columns: DataType) -> StructType:
    """Return a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """The schema and integrity constraints of a movie database table.

    ``key`` is the primary key (non-null and unique). ``parents`` maps each foreign key column to
    the referenced table, which uses the same column name. ``max_lengths`` limits blank-padded text
    columns. In addition, any ``rating`` must be between 0 and 5 and any ``ts`` between 0 and now.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    parents: Mapping[str, str] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


USERS = TableSpec(
    "users",
    struct(userid=BIGINT, name=STRING),
    key=("userid",),
    max_lengths={"name": 20},
)
MOVIES = TableSpec("movies", struct(movieid=BIGINT, title=STRING), key=("movieid",))
TAGINFO = TableSpec(
    "taginfo",
    struct(tagid=BIGINT, content=STRING),
    key=("tagid",),
    max_lengths={"content": 255},
)
GENRES = TableSpec(
    "genres",
    struct(genreid=BIGINT, name=STRING),
    key=("genreid",),
    max_lengths={"name": 20},
)
RATINGS = TableSpec(
    "ratings",
    struct(userid=BIGINT, movieid=BIGINT, rating=DOUBLE, ts=BIGINT),
    key=("userid", "movieid"),
    parents={"userid": "users", "movieid": "movies"},
)
TAGS = TableSpec(
    "tags",
    struct(userid=BIGINT, movieid=BIGINT, tagid=BIGINT, ts=BIGINT),
    key=("userid", "movieid", "tagid"),
    parents={"userid": "users", "movieid": "movies", "tagid": "taginfo"},
)
HASAGENRE = TableSpec(
    "hasagenre",
    struct(movieid=BIGINT, genreid=BIGINT),
    key=("movieid", "genreid"),
    parents={"movieid": "movies", "genreid": "genres"},
)

DIMENSION_TABLES = (USERS, MOVIES, TAGINFO, GENRES)
FACT_TABLES = (RATINGS, TAGS, HASAGENRE)
MOVIE_TABLES = DIMENSION_TABLES + FACT_TABLES

RATING_REQUESTS = struct(
    insert_id=BIGINT,
    userid=BIGINT,
    movieid=BIGINT,
    rating=DOUBLE,
    ts=BIGINT,
    ts_sent=BooleanType(),
    received_at=TimestampNTZType(),
)
BUSINESSES = struct(
    business_id=BIGINT,
    name=STRING,
    full_address=STRING,
    city=STRING,
    state=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    categories=ArrayType(STRING),
)
DOCUMENTS = struct(doc_id=BIGINT, doc=STRING)
LINES = struct(line_no=BIGINT, line=STRING)
DUMP_LINES = struct(line_no=BIGINT, file_name=STRING, line=STRING)

SCHEMAS = {
    **{spec.name: spec.schema for spec in MOVIE_TABLES},
    "rating_inserts": RATING_REQUESTS,
    "rating_lines": LINES,
    "dump_lines": DUMP_LINES,
    "businesses": BUSINESSES,
    "business_docs": DOCUMENTS,
}

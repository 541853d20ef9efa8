"""Helpers for building small test corpora. All texts, addresses and credentials are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\x00",
    "🙂 ß İ   ",
    "a" * 70_000,
    "ab cd " * 12_000,
]
# Names that collide with the operators' internal helper columns.
CONFLICTING_COLUMNS = [
    "rank",
    "row",
    "digest",
    "_salt",
    "root",
    "found",
    "Plan",
    "mix",
    "verdict",
    "a.b",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and extra string columns in up to three partitions."""
    schema = pa.schema(
        {"doc_id": pa.int64()} | dict.fromkeys(["text", *extra_columns], pa.string())
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def random_words(
    rng: random.Random, count: int, letters: str = "abcdefghiklmnoprstuw"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 10))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    words = text.split()
    for _ in range(num_edits):
        index, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[index : index + num_deleted] = random_words(rng, num_inserted)
    return " ".join(words)

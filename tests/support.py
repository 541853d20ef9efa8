"""Helpers for building small inputs and comparing results."""

import csv
import io
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from marginbook.operators.hot_keys import HOT_KEY_ROWS_CONF
from marginbook.queries import sql
from marginbook.sources.tables import SCHEMAS
from marginbook.storage.editions import Edition

LOADED_AT = datetime(2023, 6, 1, tzinfo=UTC)


def make_skew_session(spark: SparkSession, hot_key_threshold: int = 25) -> SparkSession:
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, str(hot_key_threshold))
    return session


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table. Load timestamps default to LOADED_AT, other omitted columns to null."""
    rows_with_defaults = [
        {"received_at": LOADED_AT, "uploaded_at": LOADED_AT, **row} for row in rows
    ]
    return pa.Table.from_pylist(rows_with_defaults, to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> Path:
    """Write all input tables as Parquet; tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return data_dir


def fill(fill_id: int, amount: object, price: object = 10, **overrides: object) -> dict:
    """Build a valid fill row for account 1; a negative amount is a sell."""
    size = Decimal(str(amount))
    return {
        "fill_id": fill_id,
        "account_id": 1,
        "created_at": f"2023-03-01T{fill_id // 60 % 24:02d}:{fill_id % 60:02d}:30Z",
        "market": "AAA-USD",
        "side": "BUY" if size > 0 else "SELL",
        "fill_size": abs(size),
        "price": Decimal(str(price)),
        **overrides,
    }


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, converting timestamps to naive UTC."""
    rows = df.toArrow().to_pylist()
    return [{name: _to_naive_utc(value) for name, value in row.items()} for row in rows]


def format_rows(df: DataFrame, *columns: str) -> list[str]:
    """Format the rows as sorted comma-separated strings, which keeps expected values short."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        ",".join(map(_format_value, row.values())) for row in records(selected_df)
    )


def to_multiset(rows: Iterable[Mapping]) -> Counter:
    """Return the rows as a multiset, with floats rounded to nine significant digits."""

    def normalize(value: object) -> object:
        return f"{value:.8e}" if isinstance(value, float) else value

    return Counter(
        tuple((name, normalize(value)) for name, value in row.items()) for row in rows
    )


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert not extra and not missing, f"surplus: {extra}\nlacking: {missing}"


def run_sql_query(name: str, data_dir: Path) -> list[dict]:
    with duckdb.connect() as connection:
        for source in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {source} AS FROM '{data_dir / source}.parquet'"
            )
        return connection.sql(sql.render_statement(name)).to_arrow_table().to_pylist()


def local_path(edition: Edition) -> Path:
    return Path(edition.folder.path.removeprefix("file:"))


def read_written_files(edition: Edition) -> dict[str, str]:
    """Return the contents of every CSV file in an edition, keyed by relative path."""
    root = local_path(edition)
    return {
        str(path.relative_to(root)): path.read_bytes().decode()
        for path in root.rglob("*.csv")
    }


def parse_csv(text: str) -> list[list[str]]:
    return list(csv.reader(io.StringIO(text, newline="")))


def _to_naive_utc(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _format_value(value: object) -> str:
    if isinstance(value, Decimal):
        text = f"{value:f}"
        return text.rstrip("0").rstrip(".") if "." in text else text
    return "" if value is None else str(value)

"""The input tables and their schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from marginbook.functions.money import MONEY_TYPE, PRICE_TYPE, SIZE_TYPE

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampType()
_DATE = DateType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TRANSFERS_SCHEMA = _build_schema(
    transfer_id=_ID,
    account_id=_ID,
    created_at=_TEXT,
    transfer_type=_TEXT,
    debit_asset=_TEXT,
    credit_asset=_TEXT,
    debit_amount=MONEY_TYPE,
    credit_amount=MONEY_TYPE,
    transaction_hash=_TEXT,
    status=_TEXT,
    confirmed_at=_TEXT,
    from_address=_TEXT,
    to_address=_TEXT,
    received_at=_TIME,
)

SCHEMAS = {
    "fills": _build_schema(
        fill_id=_ID,
        account_id=_ID,
        created_at=_TEXT,
        market=_TEXT,
        side=_TEXT,
        fill_size=SIZE_TYPE,
        price=PRICE_TYPE,
        fee=MONEY_TYPE,
        liquidity=_TEXT,
        order_type=_TEXT,
        received_at=_TIME,
    ),
    "funding_payments": _build_schema(
        account_id=_ID,
        effective_at=_TEXT,
        market=_TEXT,
        payment=_TEXT,
        received_at=_TIME,
    ),
    "transfers": _TRANSFERS_SCHEMA,
    "transfer_updates": StructType(
        [StructField("update_id", _ID), *_TRANSFERS_SCHEMA.fields]
    ),
    "upload_files": _build_schema(
        file_id=_ID, account_id=_ID, file_name=_TEXT, uploaded_at=_TIME, content=_TEXT
    ),
    "ledger_files": _build_schema(
        file_id=_ID, account_id=_ID, folder=_TEXT, file_name=_TEXT, content=_TEXT
    ),
    "slice_requests": _build_schema(
        request_id=_ID, account_id=_ID, folder=_TEXT, start_date=_DATE, end_date=_DATE
    ),
}


def require_columns(df: DataFrame, name: str, required: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` if any required column is missing."""
    missing = [column for column in required if column not in df.columns]
    if missing:
        raise ValueError(f"{name} lacks required columns: {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (file or folder) and cast to the declared column types."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    actual_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: df[field.name].cast(field.dataType)
        for field in SCHEMAS[name]
        if actual_types.get(field.name, field.dataType) != field.dataType
    }
    return df.withColumns(casts) if casts else df

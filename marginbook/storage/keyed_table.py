"""A partitioned Parquet table that supports upserts and deletes, applying each load exactly once."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marginbook.functions.times import DAY, time_bucket_index
from marginbook.session import task_slots
from marginbook.storage.folder import Folder

Version = dict[str, Any]

_DELETED = "_is_deleted"
_VERSION = "_version"
_PART = "_part"
_MAX_LAYERS = 8


@dataclass(frozen=True)
class Load:
    """Idempotency key for a batch of rows. A source must apply its numbered loads in order."""

    source: str
    number: int = 0


def by_account() -> Column:
    return F.xxhash64("account_id")


def by_id_range(id_col: str) -> Column:
    """Return a locality expression that co-locates recent rows, for ids that increase over time."""
    return F.shiftright(id_col, 20)


def by_days(time_col: str, days: int = 1) -> Column:
    return time_bucket_index(time_col, days * DAY)


class _Layer(NamedTuple):
    """One data folder of a partition. Only layers with ``overrides`` set can repeat an older key."""

    folder: str
    size: int
    overrides: bool


class KeyedTable:
    """A merge-on-read table with unique keys, compared using null-safe equality.

    ``locality`` is an integer expression that is constant for a key and that the rows of a load
    tend to share, such as a month or an account hash. It determines the row's partition; the
    partition count is fixed at the shuffle partition count of the first load's session. A load
    adds a layer to the affected partitions and publishes a new list of layers, without reading or
    rewriting any other partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], locality: Column
    ):
        self.spark = spark
        self.keys = tuple(keys)
        self._locality = locality
        self._folder = Folder.at(spark, path)
        self._versions = self._folder / "_versions"
        self._seen_version = 0

    def exists(self) -> bool:
        return self._newest() is not None

    def has_applied(self, load: Load) -> bool:
        return _is_load_applied(self._newest(), load)

    def next_load(self, source: str) -> Load:
        """Return the load that follows the last one applied from a source."""
        loads = (self._newest() or {"loads": {}})["loads"]
        return Load(source, loads.get(source, -1) + 1)

    def append(self, load: Load, df: DataFrame) -> None:
        """Append rows whose keys have never been in the table."""
        self._commit(load, df.withColumn(_DELETED, F.lit(False)), overrides=False)

    def merge(
        self, load: Load, df: DataFrame, delete_when: Column | None = None
    ) -> None:
        """Upsert rows by key, and delete those that match ``delete_when``."""
        is_deleted = (
            F.lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        )
        if self.exists():
            self._commit(load, df.withColumn(_DELETED, is_deleted), overrides=True)
        else:
            self.append(load, df.where(~is_deleted))

    def read(self, after: Load | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot immediately after the given load."""
        if after is None:
            version = self._newest()
        else:
            versions = map(self._versions.record, self._versions.names())
            version = next(
                (version for version in versions if _is_load_applied(version, after)),
                None,
            )
        if version is None:
            raise FileNotFoundError(
                f"{self._folder.path} has not taken {after or 'any load'}"
            )
        return self._rows(version, version["layers"])

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to; empty before the first load."""
        version = self._newest()
        if version is None:
            return df.limit(0)
        # Collects at most one row per partition.
        partitions = (
            df.select(self._partition(version).cast("string")).distinct().collect()
        )
        return self._rows(version, [partition for (partition,) in partitions])

    def _commit(self, load: Load, df: DataFrame, overrides: bool) -> None:
        initial_version = {
            "number": 0,
            "loads": {},
            "partitions": task_slots(self.spark),
            "layers": {},
        }
        version = self._newest() or initial_version
        if _is_load_applied(version, load):
            return
        version["number"] += 1
        version["loads"][load.source] = load.number
        df = df.withColumn(_VERSION, F.lit(version["number"]))
        version.setdefault("schema", df.schema.toNullable().jsonValue())
        for partition, (folder, size) in self._store(version, df).items():
            version["layers"].setdefault(partition, []).append(
                _Layer(folder, size, overrides)
            )
        self._fold(version)
        self._versions.publish(_format_version_name(version["number"]), version)

    def _fold(self, version: Version) -> None:
        """Compact the newest layers of each partition that exceeds ``_MAX_LAYERS``.

        An older layer is included only once the newer ones total half its size. This limits write
        amplification: a row is rewritten only a few times, however many small loads follow it.
        """
        to_compact = {}
        for partition, layers in version["layers"].items():
            if len(layers) > _MAX_LAYERS:
                selected = to_compact[partition] = [
                    _Layer(*layers.pop()),
                    _Layer(*layers.pop()),
                ]
                while layers and _Layer(*layers[-1]).size <= 2 * sum(
                    layer.size for layer in selected
                ):
                    selected.append(_Layer(*layers.pop()))
        if not to_compact:
            return
        # A fully compacted partition has no older layers left, so its tombstones can be dropped.
        fully_compacted = [
            int(partition)
            for partition in to_compact
            if not version["layers"][partition]
        ]
        df = self._latest(
            version, [layer for selected in to_compact.values() for layer in selected]
        )
        df = df.where(
            ~(F.col(_DELETED) & self._partition(version).isin(fully_compacted))
        )
        for partition, (folder, size) in self._store(version, df).items():
            overrides = int(partition) not in fully_compacted and any(
                layer.overrides for layer in to_compact[partition]
            )
            version["layers"][partition].append(_Layer(folder, size, overrides))

    def _partition(self, version: Version) -> Column:
        return F.pmod(F.zeroifnull(self._locality), F.lit(version["partitions"])).cast(
            "int"
        )

    def _newest(self) -> Version | None:
        # A stream adds a version per micro-batch, so list the versions only on the first call.
        number = self._seen_version or len(self._versions.names())
        while (self._versions / _format_version_name(number + 1)).exists():
            number += 1
        self._seen_version = number
        return self._versions.record(_format_version_name(number)) if number else None

    def _store(self, version: Version, df: DataFrame) -> dict[str, tuple[str, int]]:
        """Write rows sorted by key, and return the folder and size of each partition written."""
        folder = self._folder.fresh("rows")
        partitioned = df.to(_get_version_schema(version)).withColumn(
            _PART, self._partition(version)
        )
        sorted_df = partitioned.hint("rebalance", _PART).sortWithinPartitions(
            _PART, *self.keys
        )
        sorted_df.write.partitionBy(_PART).parquet(folder.path)
        return {
            name.removeprefix(f"{_PART}="): (
                f"{folder.name}/{name}",
                (folder / name).size(),
            )
            for name in folder.names()
            if name.startswith(f"{_PART}=")
        }

    def _rows(self, version: Version, partitions: Iterable[str]) -> DataFrame:
        layers = [
            _Layer(*layer)
            for partition in partitions
            for layer in version["layers"].get(partition, ())
        ]
        return (
            self._latest(version, layers)
            .where(~F.col(_DELETED))
            .drop(_DELETED, _VERSION)
        )

    def _latest(self, version: Version, layers: list[_Layer]) -> DataFrame:
        """Return the latest row for each key in the given layers, including tombstones."""

        def read_layers(overrides: bool) -> DataFrame:
            folders = (layer.folder for layer in layers if layer.overrides == overrides)
            reader = self.spark.read.schema(_get_version_schema(version))
            return reader.parquet(*((self._folder / name).path for name in folders))

        if not any(layer.overrides for layer in layers):
            return read_layers(False)
        changes = read_layers(True)
        key = F.struct(*self.keys)
        changed_keys = changes.select(key.alias("_key"))
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(_VERSION))
        )
        latest = (
            changes.withColumn("_age", recency_rank)
            .where(F.col("_age") == 1)
            .drop("_age")
        )
        return (
            read_layers(False)
            .join(changed_keys, key == F.col("_key"), "anti")
            .union(latest)
        )


def _get_version_schema(version: Version) -> StructType:
    return StructType.fromJson(version["schema"])


def _format_version_name(number: int) -> str:
    return f"{number:012d}"


def _is_load_applied(version: Version | None, load: Load) -> bool:
    return version is not None and version["loads"].get(load.source, -1) >= load.number

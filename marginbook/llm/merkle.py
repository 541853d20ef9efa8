"""Merkle tree manifests: a root hash for a whole dataset and an inclusion proof for each row.

Each row is a leaf. Within a group, leaves are ordered by id and hashed in runs of up to ``fan_out``
siblings, level by level, until only the group's subroot remains. The subroots, ordered by group,
are reduced the same way to the root. All hashes are SHA-256, concatenated as lowercase hex strings.

To avoid sorting the leaves, their positions come from rank queries on id bitmaps. A position maps
to a tile (a subtree stored in one row) and a slot within it, so several levels are reduced per
shuffle. Tile hashes become the nodes of the next tier, so 8 ** 12 leaves need four shuffles of
decreasing size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marginbook.functions.columns import as_column
from marginbook.llm.bitmap_rank import RankIndex
from marginbook.operators.hot_keys import HotKeys
from marginbook.operators.ordered import numbered
from marginbook.storage.folder import Folder
from marginbook.storage.scratch import materialize, materialize_in, scratch_scope

MANIFEST_FILE = "manifest.json"

_HEX_DIGITS = 64
_MAX_TILE_SLOTS = 512
_PROOF_TYPE = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: the ``fields`` hashed into each leaf, the grouping column, and the fan-out."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    fan_out: int = 8

    def __post_init__(self) -> None:
        if not self.fields or not 2 <= self.fan_out <= _MAX_TILE_SLOTS:
            raise ValueError(f"{self} is out of range")

    @property
    def tile_levels(self) -> int:
        return max(
            levels for levels in range(1, 10) if self.fan_out**levels <= _MAX_TILE_SLOTS
        )

    @property
    def tile_slots(self) -> int:
        return self.fan_out**self.tile_levels

    def leaves(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``leaf`` hash, and a ``group`` key that sorts nulls first.

        Each field is encoded as its UTF-8 byte length, a colon and its value, or as a dash if null.
        """

        def as_string(name: str) -> Column:
            return F.col(f"`{name}`").cast("string")

        def length_prefix(value: Column) -> Column:
            return F.coalesce(
                F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")
            )

        return docs.select(
            F.col("doc_id").cast("long"),
            F.coalesce(F.concat(F.lit("="), as_string(self.group_by)), F.lit("")).alias(
                "group"
            ),
            F.sha2(
                F.concat(*(length_prefix(as_string(name)) for name in self.fields)), 256
            ).alias("leaf"),
        )


@scratch_scope()
def write_manifest(
    docs: DataFrame, path: str, shape: TreeShape = TreeShape()
) -> Manifest:
    """Hash all rows in a single scan and write the Merkle tree to a new or empty folder.

    Null and the empty string hash differently in every field. The null group sorts first, followed
    by the others in UTF-8 byte order. Texts are not truncated, and each duplicate row gets its own
    leaf. Leaves with the same id are ordered by hash, and null ids sort last. Other columns are
    ignored regardless of name. Empty input produces no leaves and a null root.
    """
    folder = Folder.at(docs.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    schemas = {}

    def write_table(df: DataFrame) -> DataFrame:
        name = f"tier-{len(schemas)}" if schemas else "leaves"
        schemas[name] = df.schema.jsonValue()
        return materialize_in(df, folder / name)

    hashed = shape.leaves(docs).withColumn("row", F.monotonically_increasing_id())
    index = RankIndex(materialize(hashed, "leaves"))
    nodes = write_table(
        index.ranked(["leaf", "row"]).drop("row").withColumnRenamed("leaf", "digest")
    )
    max_width = nodes.agg(F.max("width")).first()[0] or 0
    while max_width > shape.tile_slots:
        nodes = write_table(_build_tiles(nodes, shape))
        max_width = -(-max_width // shape.tile_slots)

    # Each group now fits in one tile, whose hash is the group's subroot and a leaf of the top tree.
    subroots = numbered(_build_tiles(nodes, shape), [F.col("group")], "position")
    max_width = subroots.count()
    top_tree_cols = {
        "group": F.lit(""),
        "position": F.col("position") - 1,
        "width": F.lit(max_width),
    }
    nodes = write_table(
        subroots.withColumns({**top_tree_cols, "subroot": F.col("digest")})
    )
    while max_width > 1:
        nodes = write_table(_build_tiles(nodes, shape))
        max_width = -(-max_width // shape.tile_slots)

    metadata = {
        "root": nodes.select("digest").first()[0] if max_width else None,
        "shape": asdict(shape),
        "has_ties": index.has_ties,
        "tables": schemas,
    }
    folder.publish(MANIFEST_FILE, metadata)
    return Manifest(docs.sparkSession, folder.path)


class Manifest:
    """A persisted Merkle tree, used to verify rows against a trusted ``root``.

    A ``proof`` has one step per level from the leaf to the root. Each step holds the sibling hashes
    ``before`` and ``after`` the node at that level.
    """

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder.at(spark, path)
        if not (folder / MANIFEST_FILE).exists():
            raise FileNotFoundError(f"{folder.path} holds no finished manifest")
        metadata = folder.record(MANIFEST_FILE)
        self.root: str | None = metadata["root"]
        self.shape = TreeShape(**metadata["shape"])
        self._has_ties = metadata["has_ties"]
        leaves, *self._tiers = (
            spark.read.schema(StructType.fromJson(schema)).parquet((folder / name).path)
            for name, schema in metadata["tables"].items()
        )
        self._leaves = leaves.select(
            "doc_id", "group", "position", F.col("digest").alias("leaf")
        )

    def proofs(self) -> DataFrame:
        """Return each leaf's ``doc_id``, ``position``, ``leaf``, ``subroot``, ``root`` and ``proof``."""
        return self._proven(self._leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a full or partial copy of the dataset by recomputing the root from each row.

        Each row is matched to a stored leaf by group and id. The result has that leaf's ``proofs``
        columns, the recomputed ``folded_root``, and ``verified``, which is true if it equals the
        root. If several leaves match, the first with an equal hash is used, falling back to the
        first overall. Unmatched rows get nulls and fail verification.
        """
        actual_leaves = self.shape.leaves(docs).withColumnRenamed("leaf", "found")
        result = self._proven(self._located(actual_leaves), "found")
        result = result.withColumn(
            "folded_root", compute_root_from_proof("found", "proof")
        ).drop("found")
        matches_root = (F.col("folded_root") == F.col("root")).eqNullSafe(True)
        return result.withColumn("verified", matches_root)

    def differences(self, docs: DataFrame) -> DataFrame:
        """Diff a full copy against the manifest. Unlike ``verify``, this detects missing rows.

        Each differing ``doc_id`` has ``lost`` and ``gained`` row counts and a ``change`` type:
        removed, added, or altered if both counts are nonzero. Duplicate rows are counted
        individually, and all null ids are grouped together.
        """
        return _diff_leaves(self._leaves, self.shape.leaves(docs))

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return the ``differences`` from a previous manifest without reading the source text.

        The trees are compared top-down. Equal roots short-circuit the comparison, and leaves in
        tiles with unchanged hashes are skipped.
        """
        if self.shape != previous.shape:
            raise ValueError(
                f"cannot compare a tree of {self.shape} with one of {previous.shape}"
            )
        if self.root == previous.root:
            return _diff_leaves(previous._leaves.limit(0), self._leaves.limit(0))
        return _diff_leaves(
            previous._leaves_apart_from(self), self._leaves_apart_from(previous)
        )

    def _leaves_apart_from(self, other: Manifest) -> DataFrame:
        """Return the leaves of tiles with no identical tile at the same position in ``other``."""
        changed_tiles = self._tiers[0].join(
            other._tiers[0], ["of_group", "tile", "digest"], "left_anti"
        )
        tile_keys = changed_tiles.select(F.col("of_group").alias("group"), "tile")
        leaves = self._leaves.withColumn(
            "tile", _int_div("position", self.shape.tile_slots)
        )
        return leaves.join(tile_keys, ["group", "tile"], "left_semi")

    def _located(self, actual_leaves: DataFrame) -> DataFrame:
        """Add the stored ``position`` and ``leaf`` that each row is verified against."""
        # Use a struct as the join key so that null ids compare equal.
        join_key = F.struct("group", "doc_id").alias("key")
        actual_leaves = actual_leaves.withColumn("key", join_key)
        leaves = self._leaves.select(join_key, "position", "leaf")
        hot_keys = HotKeys.find(actual_leaves, "key")
        if not self._has_ties:
            return hot_keys.attach(actual_leaves, leaves, ["key"], "left")
        first_leaf = F.min(F.struct("position", "leaf"))
        first_by_hash = leaves.groupBy("key", F.col("leaf").alias("found")).agg(
            first_leaf.alias("equal")
        )
        first_by_key = leaves.groupBy("key").agg(first_leaf.alias("first"))
        joined = hot_keys.attach(actual_leaves, first_by_key, ["key"], "left").join(
            first_by_hash, ["key", "found"], "left"
        )
        resolved = joined.withColumn("chosen", F.coalesce("equal", "first"))
        return resolved.select(*actual_leaves.columns, "chosen.*")

    def _proven(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        root = F.lit(self.root).cast("string").alias("root")
        proofs = _with_proofs(leaves, self._tiers, self.shape)
        return proofs.select(
            "doc_id", "position", "leaf", "subroot", root, "proof", *extra_cols
        )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root hash from a leaf hash and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all siblings in a proof into one digest, level by level and from left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def _diff_leaves(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff leaves by summing signed counts, so no task has to collect all rows of an id."""
    keys = ("doc_id", "group", "leaf")
    net = F.col("net")
    signed = old.select(*keys, F.lit(-1).alias("net")).union(
        new.select(*keys, F.lit(1))
    )
    unmatched = signed.groupBy(*keys).agg(F.sum(net).alias("net")).where(net != 0)
    lost, gained = (F.sum(F.greatest(count, F.lit(0))) for count in (-net, net))
    change = (
        F.when(gained == 0, "removed").when(lost == 0, "added").otherwise("altered")
    )
    return unmatched.groupBy("doc_id").agg(
        change.alias("change"), lost.alias("lost"), gained.alias("gained")
    )


def _build_tiles(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Group nodes into tiles and reduce each tile to one node of the next tier.

    Each tile stores its ``levels`` as arrays of runs (concatenated sibling hashes). Reduction stops
    at the first level with a single node, but a trailing node without siblings in a wider level is
    still hashed like any other run.
    """
    slots = shape.tile_slots
    fan_out = shape.fan_out
    width = F.col("width")
    digest_by_slot = F.map_from_entries(
        F.collect_list(F.struct(F.col("position") % slots, "digest"))
    )
    tiles = (
        nodes.groupBy("group", "width", _int_div("position", slots).alias("tile"))
        .agg(digest_by_slot.alias("filled"))
        .withColumn(
            "nodes",
            F.transform(_array_indices("filled", 1), lambda i: F.col("filled")[i]),
        )
        .withColumn("levels", F.array().cast("array<array<string>>"))
    )
    runs = F.transform(
        _array_indices("nodes", fan_out),
        lambda i: F.array_join(F.slice("nodes", i + 1, fan_out), ""),
    )
    hashes = F.transform("runs", lambda run: F.sha2(run, 256))
    for level in range(shape.tile_levels):
        tiles = tiles.withColumn(
            "runs", F.when(width > fan_out**level, runs)
        ).withColumns(
            {
                "nodes": F.coalesce(hashes, "nodes"),
                "levels": F.concat("levels", F.array("runs")),
            }
        )
    return tiles.select(
        F.col("group").alias("of_group"),
        "tile",
        F.array_compact("levels").alias("levels"),
        "group",
        F.col("tile").alias("position"),
        _int_div(width + slots - 1, slots).alias("width"),
        F.col("nodes")[0].alias("digest"),
    )


def _with_proofs(
    nodes: DataFrame, tiers: Sequence[DataFrame], shape: TreeShape
) -> DataFrame:
    """Add each node's ``proof``: the steps within its tile, followed by that tile's proof.

    Sibling hashes are shuffled once per run of nodes, and the full leaf proofs are never shuffled.
    """
    if not tiers:
        return nodes.withColumn("proof", F.array().cast(_PROOF_TYPE))
    tiles = _with_proofs(tiers[0], tiers[1:], shape)
    fan_out = shape.fan_out
    strides = F.lit([fan_out**level for level in range(shape.tile_levels)])
    subroot_cols = ["subroot"] if "subroot" in tiles.columns else []

    def get_ancestor_run(runs: Column, level: Column) -> Column:
        return runs[_int_div("run_no", strides[level])]

    def build_proof_step(run: Column, level: Column) -> Column:
        start = (_int_div("position", strides[level]) % fan_out * _HEX_DIGITS).cast(
            "int"
        )
        before = F.left(run, start)
        after = F.substr(run, start + _HEX_DIGITS + 1)
        return F.struct(before.alias("before"), after.alias("after"))

    run_count = F.coalesce(F.array_size(F.get("levels", 0)), F.lit(1))
    runs = tiles.withColumn(
        "run_no", F.explode(F.sequence(F.lit(0), run_count - 1))
    ).select(
        F.col("of_group").alias("group"),
        (F.col("tile") * (shape.tile_slots // fan_out) + F.col("run_no")).alias("run"),
        F.transform("levels", get_ancestor_run).alias("own_runs"),
        F.col("proof").alias("above"),
        *subroot_cols,
    )
    # Salt rows missing from the tree with negative join keys, which never match, to avoid skew.
    run_key = F.coalesce(
        _int_div("position", fan_out), -1 - F.pmod(F.hash("*"), F.lit(2**30))
    )
    proof = F.concat(F.transform("own_runs", build_proof_step), "above").alias("proof")
    joined = nodes.withColumn("run", run_key).join(runs, ["group", "run"], "left")
    return joined.select(*nodes.columns, *subroot_cols, proof)


def _array_indices(collection: str, step: int) -> Column:
    return F.sequence(F.lit(0), F.size(collection) - 1, F.lit(step))


def _int_div(dividend: Column | str, divisor: Column | int) -> Column:
    return F.call_function("div", as_column(dividend), F.lit(divisor))

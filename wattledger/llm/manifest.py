"""Merkle manifests for datasets: one root that commits to all rows, and an inclusion proof per row (Merkle, 1987).

Digests are lowercase hex SHA-256, and a parent is the hash of its children's concatenated digests. Each tree is
split into aligned blocks of nodes. A block stores each level as one string, so parents and siblings are
fixed-width substrings. The block roots form the nodes of the next tier.
Everything runs in Spark SQL, and no row holds more than one block.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    floor,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    substring,
    transform,
)

from wattledger.functions import named
from wattledger.llm.execution import store
from wattledger.operators.joins import attach, stack
from wattledger.operators.ordered import prefix_scan

DIGEST_WIDTH = 64
_BLOCK_KEY = ["tree", "block"]
_EMPTY_PROOF = "cast(array() AS array<struct<before: string, after: string>>)"


@dataclass(frozen=True)
class ManifestLayout:
    """The fields hashed into each leaf and the shape of the trees. `block_height` does not affect any digest."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    arity: int = 2
    block_height: int = 8

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_height < 1 or self.block_size > 2**16:
            raise ValueError(
                "A parent has two children or more, and a block from one level to 65,536 nodes"
            )
        object.__setattr__(self, "fields", tuple(self.fields))

    @property
    def block_size(self) -> int:
        return self.arity**self.block_height

    def leaf(self) -> Column:
        """Hash the fields, encoding each as `<byte length>:<text>`, or `-` if null."""
        texts = (col(field).cast("string") for field in self.fields)
        encoded_fields = (
            coalesce(concat(octet_length(text), lit(":"), text), lit("-"))
            for text in texts
        )
        return sha2(concat(*encoded_fields), 256)


@dataclass(frozen=True)
class Manifest:
    """The materialized tables of a manifest.

    `entries` has the `key`, `tree`, `position` and `leaf` of each row. `blocks` has the bottom-tier `levels`
    for each `tree` and `block`, plus the `proof` from that block up to `subroot` and `root`.
    """

    layout: ManifestLayout
    entries: DataFrame
    blocks: DataFrame

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "Manifest":
        """Load the manifest that `build_manifest` wrote to `folder`."""
        layout, entries, blocks = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("layout", "entries", "blocks")
        )
        return Manifest(ManifestLayout(**layout.first().asDict()), entries, blocks)

    def root(self) -> str | None:
        """Return the Merkle root to publish, or None for an empty dataset."""
        return next((row.root for row in self.blocks.select("root").take(1)), None)

    def proofs(self) -> DataFrame:
        """Return each entry with its `subroot`, `root` and `proof` (the siblings `before` and `after` it at each level)."""
        return _with_proofs(self.entries, self.blocks, self.layout)

    def verify(self, df: DataFrame, published_root: str | None = None) -> DataFrame:
        """Mark each row as `verified` if its leaf hash and its entry's proof reproduce the root.

        Also returns the columns of `proofs`, `presented_leaf` and `folded_root`. Each row is matched to the first
        entry with the same key and leaf, falling back to the first with the same key. Unmatched rows have null
        entry columns and fail verification. Key matching is null-safe, and extra columns are ignored.

        Anyone who can tamper with the rows may also be able to rebuild the manifest. If `published_root` is
        given, rows are verified against it instead, so the stored tables need not be trusted.
        """
        input_leaves = df.select(
            *named(key=col(self.layout.key), leaf=self.layout.leaf())
        )
        first_entry_expr = "min(struct(tree, position, leaf))"
        by_key_and_leaf, by_key = (
            self.entries.groupBy(*keys).agg(expr(first_entry_expr).alias(name))
            for name, keys in (("exact", ["key", "leaf"]), ("by_key", ["key"]))
        )
        joined = attach(
            attach(input_leaves, by_key_and_leaf, ["key", "leaf"]), by_key, ["key"]
        )
        with_entries = joined.selectExpr(
            "key", "leaf AS presented_leaf", "coalesce(exact, by_key) AS entry"
        )
        with_proofs = _with_proofs(
            with_entries.select("key", "entry.*", "presented_leaf"),
            self.blocks,
            self.layout,
        )
        with_roots = with_proofs.withColumn(
            "folded_root", compute_root_from_proof(col("presented_leaf"), col("proof"))
        )
        expected_root = col("root") if published_root is None else lit(published_root)
        return with_roots.withColumn(
            "verified", coalesce(col("folded_root") == expected_root, lit(False))
        )

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the entries whose key is missing from `df`."""
        return attach(
            self.entries,
            df.select(col(self.layout.key).alias("key")).distinct(),
            ["key"],
            "left_anti",
        )

    def changes_since(self, older: "Manifest") -> DataFrame:
        """Return each `key` whose rows have changed since an older manifest, without reading either dataset.

        `added` and `removed` are row counts, and `change` is "added", "removed" or, if both apply, "changed".
        Duplicate rows are counted individually, and null is a valid key. Blocks with identical leaves in
        both manifests are skipped, so only entries in differing blocks are compared. An insertion
        shifts all later blocks in its tree, which adds work but does not affect the result.
        """
        if older.layout != self.layout or self.layout.key not in self.layout.fields:
            raise ValueError(
                "Manifests are compared under one layout, whose leaves cover the key"
            )
        sides = ((self, 1), (older, -1))
        # The block of a single-leaf tree has no levels, so fall back to its subroot.
        content_expr = "coalesce(sha2(get(levels, 0), 256), subroot) AS content"
        versions = stack(
            side.blocks.selectExpr(*_BLOCK_KEY, content_expr) for side, _ in sides
        ).groupBy(*_BLOCK_KEY, "content")
        changed_blocks = store(
            versions.count().filter("count = 1").select(*_BLOCK_KEY).distinct(),
            "differing_blocks",
        )
        block_expr = f"position div {self.layout.block_size} AS block"
        entries = stack(
            side.entries.selectExpr("*", block_expr, f"{sign} AS sign")
            for side, sign in sides
        )
        deltas = (
            attach(entries, changed_blocks, _BLOCK_KEY, "left_semi")
            .groupBy("key", "leaf")
            .agg(*named(gain="sum(sign)"))
        )
        counts = named(
            added="sum(greatest(gain, 0))", removed="sum(greatest(-gain, 0))"
        )
        change_expr = "CASE WHEN removed = 0 THEN 'added' WHEN added = 0 THEN 'removed' ELSE 'changed' END AS change"
        return (
            deltas.filter("gain != 0")
            .groupBy("key")
            .agg(*counts)
            .selectExpr("*", change_expr)
        )


def build_manifest(
    df: DataFrame,
    layout: ManifestLayout = ManifestLayout(),
    *,
    folder: str | None = None,
) -> Manifest:
    """Build a manifest for `df` and write it to a new `folder`, or to scratch storage by default.

    Each value of the group column, including null, gets a tree with leaves sorted by key (nulls first), then
    by digest. Each run of `arity` nodes, including a shorter final run, is hashed into a parent until only
    the group's subroot remains. The subroots, sorted by group (nulls first), are combined into the root
    in the same way. Each duplicate row gets its own leaf, texts are hashed in full, and columns
    not named in the layout are ignored.
    """
    leaves = df.select(
        *named(key=col(layout.key), tree=col(layout.group), leaf=layout.leaf())
    )
    # Salt with the source partition ID so that a heavily duplicated row can be spread across tasks.
    leaves = store(leaves.withColumn("origin", spark_partition_id()), "manifest_leaves")
    entries = store(
        _assign_node_positions(leaves, ["key", "leaf", "origin"]).drop("origin"),
        "entries",
        folder,
    )
    tiers = _build_tiers(entries.withColumnRenamed("leaf", "node"), layout)

    subroots = tiers[-1].selectExpr("0 AS tree", "tree AS branch", "top AS node")
    subroots = store(_assign_node_positions(subroots, ["branch"]), "manifest_subroots")
    root_tiers = _build_tiers(subroots, layout)
    root_block = root_tiers[-1].selectExpr(
        "*", f"{_EMPTY_PROOF} AS proof", "top AS root"
    )
    subroot_proofs = _with_proofs(
        subroots, _propagate_proofs(root_block, root_tiers[:-1], layout), layout
    )
    top_blocks = attach(
        tiers[-1],
        subroot_proofs.selectExpr("branch AS tree", "proof", "node AS subroot", "root"),
        ["tree"],
    )
    blocks = store(
        _propagate_proofs(top_blocks, tiers[:-1], layout).drop("top", "size"),
        "blocks",
        folder,
    )
    if folder:
        settings = {
            name: lit(list(value) if name == "fields" else value)
            for name, value in vars(layout).items()
        }
        store(df.sparkSession.range(1).select(*named(**settings)), "layout", folder)
    return Manifest(layout, entries, blocks)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf hash and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, level: sha2(concat(level["before"], node, level["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash a proof's sibling digests, level by level and from left to right."""
    return sha2(
        array_join(
            transform(proof, lambda level: concat(level["before"], level["after"])), ""
        ),
        256,
    )


def _assign_node_positions(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's zero-based `position` within its `tree`, and the `size` of that tree."""
    numbered = prefix_scan(
        nodes, ["tree"], order_by, running={"position": lit(1)}, total={"size": lit(1)}
    )
    return numbered.withColumn("position", col("position") - 1)


def _build_tiers(nodes: DataFrame, layout: ManifestLayout) -> list[DataFrame]:
    """Hash numbered nodes block by block, then recurse on the block roots until every tree fits in one block.

    Each block stores its `levels` bottom-up, except for its root, which is stored in `top`. Levels are
    binary so that substring lookups use byte offsets instead of scanning characters.
    """
    children_width = DIGEST_WIDTH * layout.arity
    parents_expr = f"""binary(concat_ws('', transform(sequence(1, length(built.top), {children_width}),
        start -> sha2(substring(built.top, start, {children_width}), 256))))"""
    # Keep hashing while the whole tree has multiple nodes at this level, even if this block has only one.
    spans = ", ".join(
        str(layout.arity**height) for height in range(layout.block_height)
    )
    levels_expr = f"""aggregate(
        filter(array({spans}), span -> span < size),
        struct(cast(array() AS array<binary>) AS levels, bottom AS top),
        (built, span) -> struct(array_append(built.levels, built.top) AS levels, {parents_expr} AS top))"""
    grouped = nodes.groupBy(
        "tree", expr(f"position div {layout.block_size} AS block"), "size"
    ).agg(
        expr(
            "binary(concat_ws('', sort_array(collect_list(struct(position, node))).node)) AS bottom"
        )
    )
    hashed = grouped.selectExpr(*_BLOCK_KEY, "size", f"{levels_expr} AS built")
    blocks = store(
        hashed.selectExpr(
            *_BLOCK_KEY, "size", "built.levels", "string(built.top) AS top"
        ),
        "manifest_tier",
    )
    if blocks.filter("block > 0").isEmpty():
        return [blocks]
    size_expr = f"(size - 1) div {layout.block_size} + 1 AS size"
    return [
        blocks,
        *_build_tiers(
            blocks.selectExpr("tree", "block AS position", size_expr, "top AS node"),
            layout,
        ),
    ]


def _propagate_proofs(
    upper_tier: DataFrame, lower_tiers: Sequence[DataFrame], layout: ManifestLayout
) -> DataFrame:
    """Propagate proofs from `upper_tier` down to the blocks of the lowest tier."""
    for tier in reversed(lower_tiers):
        upper_tier = _with_proofs(
            tier.withColumn("position", col("block")), upper_tier, layout
        ).drop("position")
    return upper_tier


def _with_proofs(
    nodes: DataFrame, blocks: DataFrame, layout: ManifestLayout
) -> DataFrame:
    """Build each node's proof by extracting its siblings from its block's levels and appending the block's proof."""
    root_cols = [name for name in ("subroot", "root") if name in blocks.columns]
    parent_blocks = blocks.selectExpr(
        "tree", "block AS holder", "levels AS held", "proof AS above", *root_cols
    )
    keyed_nodes = nodes.selectExpr("*", f"position div {layout.block_size} AS holder")

    def extract_siblings(level: Column, height: Column) -> Column:
        index = floor(
            col("position") % layout.block_size / F.pow(lit(layout.arity), height)
        ).cast("int")
        child_index = index % layout.arity
        before = substring(
            level, (index - child_index) * DIGEST_WIDTH + 1, child_index * DIGEST_WIDTH
        )
        after = substring(
            level,
            (index + 1) * DIGEST_WIDTH + 1,
            (layout.arity - 1 - child_index) * DIGEST_WIDTH,
        )
        return struct(*named(before=before.cast("string"), after=after.cast("string")))

    proof = concat(transform("held", extract_siblings), "above").alias("proof")
    # The blocks table grows with the dataset, so always use a shuffle join instead of a broadcast.
    return attach(
        keyed_nodes, parent_blocks.hint("shuffle_hash"), ["tree", "holder"]
    ).select(*nodes.columns, *root_cols, proof)

"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Among documents that share a prefix shingle, the smallest id is the leader and the rest are its
   followers. Similar documents share a prefix shingle and therefore a leader, and near duplicates
   have only a few leaders each.
3. Each leader's followers are hash-partitioned into slices of bounded size. A tile consists of one
   or two slices and is self-joined using a signature tree.
4. Slices must also be compared with each other, but grouping only needs the pairs that are not yet
   connected. Step 3 already connects a large group of near duplicates, which avoids comparing all
   of its pairs.

Shingles are compared by 64-bit hashes. Nothing is sampled or capped.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import from_binary
from holdfast.llm.grouping import (
    connected_components,
    materialize_and_release_shuffles,
    union_components,
    with_group_aggregate,
)
from holdfast.llm.shingles import shingle_profiles
from holdfast.llm.signature_tree import SignatureTree

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SLICE_SHINGLES = 2**18

# Minimum weight of a document, which bounds the number of documents per slice.
_MIN_WEIGHT = 128
_TILE_KEYS = ("leader", "row", "column")


def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    *,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component).

    Two documents are connected if the Jaccard similarity of their shingle sets is at least
    ``threshold``. Text that is null or has no words has no shingles and matches nothing. The output
    has one row per input row: duplicate ids share a component, and null ids get a null component.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    join = _Join.prepare(documents, threshold, shingle_words, slice_shingles)
    edges = materialize_and_release_shuffles(join.connect(join.single_slices()))
    multi_slice = join.followers.filter("n_slices > 1")
    if not multi_slice.isEmpty():
        partial_components = connected_components(edges)
        flagged = _flag_outside_largest_component(
            _with_component(multi_slice, partial_components)
        )
        edges = partial_components.toDF(*edges.columns).union(
            join.connect(join.slice_pairs(flagged))
        )
    components = connected_components(edges.union(join.classes))
    return _with_component(join.profiles.select("doc_id", "n_shingles"), components)


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep only the document with the smallest id in each group from ``near_duplicate_groups``.

    Filtering is by id, so rows with a null id are kept, as are all texts that share a retained id.
    Rows with the same id and text are deduplicated.
    """
    groups = near_duplicate_groups(documents, threshold, shingle_words)
    duplicates = groups.filter("doc_id != component_id").select("doc_id")
    retained = documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    ids_are_unique = documents.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return retained if ids_are_unique else retained.dropDuplicates(["doc_id", "text"])


def similar_pairs(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    *,
    slice_shingles: int = SLICE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a document-to-representative mapping.

    Each pair has ``doc_id``, a larger ``other_id`` and ``jaccard``. A set is represented by its
    smallest id, and the second DataFrame maps each of its other ``doc_id`` values to that
    ``class_id``.
    """
    join = _Join.prepare(documents, threshold, shingle_words, slice_shingles)
    exact_threshold = join.threshold

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        batches = [
            np.zeros((3, 0), dtype=np.int64),
            *_build_signature_tree(tile).similar_pairs(exact_threshold),
        ]
        left, right, overlap = np.concatenate(batches, axis=1)
        low, high = np.sort([ids[left], ids[right]], axis=0)
        jaccard = overlap / (sizes[left] + sizes[right] - overlap)
        return pa.table({"doc_id": low, "other_id": high, "jaccard": jaccard})

    singleton_columns = {"component_id": F.col("doc_id"), "stray": F.lit(True)}
    multi_slice = join.followers.filter("n_slices > 1").withColumns(singleton_columns)
    tiles = join.tiles(join.single_slices().unionByName(join.slice_pairs(multi_slice)))
    pairs = tiles.applyInArrow(
        find_tile_pairs, "doc_id bigint, other_id bigint, jaccard double"
    )
    return pairs.filter("doc_id != other_id").distinct(), join.classes.filter(
        "doc_id != class_id"
    )


@dataclass(frozen=True)
class _Join:
    """Materialized DataFrames used to build the tiles of the similarity join."""

    threshold: Fraction
    slice_shingles: int
    profiles: DataFrame
    classes: DataFrame
    followers: DataFrame

    @classmethod
    def prepare(
        cls,
        documents: DataFrame,
        threshold: float,
        shingle_words: int,
        slice_shingles: int,
    ) -> "_Join":
        if not 0 < threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {threshold}"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        profiles = materialize_and_release_shuffles(
            shingle_profiles(documents, shingle_words, exact_threshold)
        )
        candidates = profiles.filter(F.length("set_id") > 0)
        set_ids = candidates.select("doc_id", "set_id")
        classes = with_group_aggregate(set_ids, ["set_id"], F.min, "doc_id", "class_id")
        classes = materialize_and_release_shuffles(classes.select("doc_id", "class_id"))

        weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).alias("weight")
        representatives = candidates.join(
            classes.filter("doc_id = class_id"), "doc_id", "left_semi"
        )
        prefixes = representatives.select(
            "doc_id", weight, F.explode("prefix").alias("shingle")
        )
        with_leader = with_group_aggregate(
            prefixes, ["shingle"], F.min, "doc_id", "leader"
        )
        followers = (
            with_leader.filter("doc_id != leader")
            .select("leader", "doc_id", "weight")
            .distinct()
        )
        with_total = with_group_aggregate(
            materialize_and_release_shuffles(followers),
            ["leader"],
            F.sum,
            "weight",
            "total",
        )
        with_n_slices = with_total.withColumn(
            "n_slices", F.ceil(F.col("total") / slice_shingles)
        )
        return cls(
            exact_threshold,
            slice_shingles,
            profiles,
            classes,
            materialize_and_release_shuffles(with_n_slices.drop("total")),
        )

    def single_slices(self) -> DataFrame:
        """Assign each slice's followers, and the leader that connects them, to one tile."""
        slice_id = _slice_id(F.col("n_slices"))
        member_id = F.explode(F.array("doc_id", "leader"))
        assignments = self.followers.withColumns({"row": slice_id, "column": slice_id})
        assignments = assignments.select(*_TILE_KEYS, member_id.alias("doc_id"))
        return assignments.withColumn("component_id", F.col("doc_id"))

    def slice_pairs(self, followers: DataFrame) -> DataFrame:
        """Return tile assignments pairing each ``stray`` slice with each slice of all followers."""
        flagged_weight = F.col("weight") * F.col("stray").cast("int")
        with_total = materialize_and_release_shuffles(
            with_group_aggregate(followers, ["leader"], F.sum, flagged_weight, "astray")
        )
        n_rows = F.ceil(F.col("astray") / self.slice_shingles)
        n_columns = F.col("n_slices")

        def assign_tiles(df: DataFrame, row: Column, column: Column) -> DataFrame:
            coordinates = row.alias("row"), column.alias("column")
            return df.select("leader", *coordinates, "doc_id", "component_id")

        row_side = assign_tiles(
            with_total.filter("stray"), _slice_id(n_rows), _explode_slice_ids(n_columns)
        )
        column_side = assign_tiles(
            with_total.filter("astray > 0"),
            _explode_slice_ids(n_rows),
            _slice_id(n_columns),
        )
        return row_side.union(column_side)

    def tiles(self, assignments: DataFrame):
        """Join tile assignments to their shingle sets and group by tile."""
        sets = self.profiles.filter(F.length("set_id") > 0).select(
            "doc_id", "n_shingles", "shared"
        )
        return assignments.distinct().join(sets, "doc_id").groupBy(*_TILE_KEYS)

    def connect(self, assignments: DataFrame) -> DataFrame:
        """Return the edges of a spanning forest connecting the similar documents in each tile."""
        threshold = self.threshold

        def find_spanning_edges(tile: pa.Table) -> pa.Table:
            ids = tile["doc_id"].to_numpy()
            component_ids = tile["component_id"].to_numpy()
            _, first, inverse = np.unique(
                component_ids, return_index=True, return_inverse=True
            )
            tree = _build_signature_tree(tile)
            initial_roots = first[inverse]
            tree.skip_within(roots := initial_roots)
            for left, right, _ in tree.similar_pairs(threshold):
                tree.skip_within(roots := union_components(roots, left, right))
            merged = first[roots[first] != first]
            return pa.table({"doc_id": ids[merged], "other_id": ids[roots[merged]]})

        return self.tiles(assignments).applyInArrow(
            find_spanning_edges, "doc_id bigint, other_id bigint"
        )


def _build_signature_tree(tile: pa.Table) -> SignatureTree:
    return SignatureTree(
        *from_binary(tile["shared"], np.int64), tile["n_shingles"].to_numpy()
    )


def _slice_id(n_slices: Column) -> Column:
    return F.pmod(F.xxhash64("leader", "doc_id"), n_slices)


def _explode_slice_ids(n_slices: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), n_slices - 1))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _flag_outside_largest_component(followers: DataFrame) -> DataFrame:
    """Add a ``stray`` flag for followers outside the largest component of their leader's group."""
    with_size = with_group_aggregate(
        followers, ["leader", "component_id"], F.sum, "weight", "size"
    )
    sort_key = F.struct("size", "component_id")
    with_largest = with_group_aggregate(
        materialize_and_release_shuffles(with_size),
        ["leader"],
        F.max,
        sort_key,
        "largest",
    )
    outside_largest = F.col("component_id") != F.col("largest.component_id")
    return with_largest.select(*followers.columns, outside_largest.alias("stray"))

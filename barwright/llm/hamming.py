"""Exact clustering of 64-bit fingerprints by Hamming distance, using DataFrame operations only.

Each bit mask defines one LSH table: fingerprints with the same masked bits share a bucket. Both mask families
guarantee that two fingerprints within the radius share at least one bucket, so there are no false negatives.
"""

import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    least,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from barwright.functions.columns import explode_part_indices
from barwright.operators.components import component_roots
from barwright.operators.joins import lookup_join
from barwright.operators.skew import HotKeys
from barwright.session import checkpoint_compactly

FINGERPRINT_BITS = 64
# Bits added to each table's key beyond the minimum needed to distinguish all fingerprints.
_EXTRA_KEY_BITS = 3
_MAX_KEY_BITS = 44


def signed(bits: int) -> int:
    """Convert an unsigned 64-bit value to the signed long that Spark stores."""
    return bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def covering_masks(radius: int) -> list[int]:
    """Build the 2^(radius + 1) - 1 masks from Pagh, "Locality-sensitive Hashing without False Negatives" (2016).

    Each bit position is assigned a non-zero vector of radius + 1 bits. The mask for a vector v selects the positions
    whose vectors have an odd dot product with v. Any ``radius`` vectors are all orthogonal to some non-zero v, whose
    mask therefore excludes those positions, while each mask still keeps about half of the bits.
    """
    vectors = range(1, 2 ** (radius + 1))
    assigned = random.Random(0).sample(vectors, min(len(vectors), FINGERPRINT_BITS))
    return [
        sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if (assigned[bit % len(assigned)] & v).bit_count() % 2
        )
        for v in vectors
    ]


def pigeonhole_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Split the bits into blocks and build one mask for each way of excluding ``radius`` blocks.

    Fingerprints within the radius differ in at most that many blocks. Larger inputs use more blocks, and therefore
    longer keys, to keep random collisions per fingerprint rare.
    """
    key_bits = min(math.log2(num_fingerprints + 1) + _EXTRA_KEY_BITS, _MAX_KEY_BITS)
    num_blocks = min(
        max(
            radius + 1,
            math.ceil(radius * FINGERPRINT_BITS / (FINGERPRINT_BITS - key_bits)),
        ),
        FINGERPRINT_BITS,
    )
    blocks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, num_blocks))
        for offset in range(num_blocks)
    ]
    return [
        sum(selected_blocks)
        for selected_blocks in combinations(blocks, num_blocks - radius)
    ]


@dataclass(frozen=True)
class HammingSearch:
    """Finds connected components of fingerprints, with edges between those within Hamming distance ``radius``.

    Attributes:
        masks: Bit masks that guarantee a shared bucket for every pair within the radius.
        radius: Maximum Hamming distance for an edge.
        confirm: Filters candidate node pairs ``a`` and ``b`` to true matches, for checks that are expensive.
        tile: Approximate maximum number of a bucket's items on each side of one task's comparison.
    """

    masks: Sequence[int]
    radius: int
    confirm: Callable[[DataFrame], DataFrame] = lambda pairs: pairs
    tile: int = 1024

    def screen(self, fingerprints: DataFrame) -> DataFrame:
        """Filter distinct ``fingerprint`` values to those that may have a neighbour within the radius.

        Most have none, and a semi-join on the masked bits drops them without materializing pairs. Fingerprints
        in hot buckets bypass the check, since :meth:`groups` can split those buckets.
        """
        exploded = fingerprints.select("fingerprint", self._each_table().alias("table"))
        entries = exploded.withColumn(
            "bucket", self._bucket(col("fingerprint"), col("table"))
        )
        hot_keys = HotKeys.of(entries, ["bucket"])
        non_skewed = entries.filter(hot_keys.parts() == 1).drop("bucket")

        left = col("a.fingerprint")
        right = col("b.fingerprint")
        same_bucket = self._bucket(left, col("a.table")) == self._bucket(
            right, col("b.table")
        )
        within_radius = bit_count(left.bitwiseXOR(right)).between(1, self.radius)
        matched = non_skewed.alias("a").join(
            non_skewed.alias("b").hint("merge"),
            same_bucket & within_radius,
            "left_semi",
        )
        return (
            matched.select("fingerprint")
            .union(entries.filter(hot_keys.parts() > 1).select("fingerprint"))
            .distinct()
        )

    def groups(self, items: DataFrame) -> DataFrame:
        """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

        ``items`` must have a ``fingerprint`` and a unique ``node``. Large clusters of near-duplicates are never
        expanded into all pairs. The first pass merges them by comparing adjacent items in each bucket. The second
        pass compares all items that share a bucket but are still in different components.
        """
        roots = component_roots(self.confirm(self._links(self.neighbours(items))))
        with_roots = checkpoint_compactly(
            items.join(roots, "node", "left").withColumn(
                "root", coalesce("root", "node")
            )
        )
        return component_roots(
            roots.union(self.confirm(self._links(self.strangers(with_roots))))
        )

    def neighbours(self, items: DataFrame) -> DataFrame:
        """Pair each item with the preceding item in each of its buckets, salting hot buckets."""
        entries = self._entries(items)
        entry_hash = xxhash64("item.node", "bucket")
        salt = pmod(entry_hash, HotKeys.of(entries, ["bucket"]).parts())
        sort_columns = [f"item.{name}" for name in items.columns if name != "node"]
        bucket_window = Window.partitionBy("bucket", salt).orderBy(
            "item.fingerprint", *sort_columns, entry_hash
        )
        return entries.select(
            col("item").alias("a"), lag("item").over(bucket_window).alias("b")
        )

    def strangers(
        self,
        items: DataFrame,
        materialize: Callable[[DataFrame], DataFrame] = checkpoint_compactly,
    ) -> DataFrame:
        """Pair items that share a bucket but have different ``root`` values.

        Items outside a bucket's largest component are joined to all items in that bucket, tile by tile.
        """
        entries = self._entries(items)
        component_sizes = entries.groupBy("bucket", "item.root").count()
        bucket_stats = component_sizes.groupBy("bucket").agg(
            max_by("root", "count").alias("largest"),
            ceil(F.sum("count") / self.tile).alias("columns"),
            ceil((F.sum("count") - F.max("count")) / self.tile).alias("rows"),
        )
        members = materialize(
            lookup_join(entries, bucket_stats.filter("rows > 0"), "bucket")
        )
        node_hash = xxhash64("item.node")
        minority_items = members.filter(col("item.root") != col("largest")).select(
            "bucket",
            col("item").alias("a"),
            pmod(node_hash, "rows").alias("i"),
            explode_part_indices("columns").alias("j"),
        )
        all_items = members.select(
            "bucket",
            col("item").alias("b"),
            pmod(node_hash, "columns").alias("j"),
            explode_part_indices("rows").alias("i"),
        )
        return minority_items.join(
            all_items.hint("merge"), ["bucket", "i", "j"]
        ).filter(col("a.root") != col("b.root"))

    def _links(self, pairs: DataFrame) -> DataFrame:
        a, b = col("a"), col("b")
        within_radius = (
            bit_count(a["fingerprint"].bitwiseXOR(b["fingerprint"])) <= self.radius
        )
        endpoints = least("a.node", "b.node").alias("a"), greatest(
            "a.node", "b.node"
        ).alias("b")
        return pairs.filter(within_radius).select(*endpoints).distinct()

    def _entries(self, items: DataFrame) -> DataFrame:
        exploded = items.select(
            struct("*").alias("item"), self._each_table().alias("table")
        )
        return exploded.select(
            "item", self._bucket(col("item.fingerprint"), col("table")).alias("bucket")
        )

    def _each_table(self) -> Column:
        return explode(lit(list(range(len(self.masks)))))

    def _bucket(self, fingerprint: Column, table_index: Column) -> Column:
        masks = lit([signed(mask) for mask in self.masks]).cast("array<long>")
        return xxhash64(table_index, fingerprint.bitwiseAND(masks[table_index]))

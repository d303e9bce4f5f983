"""Mixing sources to target weights by capped water-filling. Uses DataFrame functions only.

Each source's target is its weighted share of the budget, capped at ``max_epochs`` times its size. The shortfall from
capped sources is redistributed to the others by weight until none exceeds its cap. Each source is then repeated for as
many full epochs as fit its target, and the remainder is sampled from its documents in seeded hash order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from barwright.functions.columns import explode_part_indices, preceding_frame
from barwright.llm.corpus import join_by_computed_key, text_or_empty, unpack_rows
from barwright.llm.numbering import with_row_numbers
from barwright.operators.joins import LookupTable, lookup_join
from barwright.session import checkpoint_compactly

# A mapping by source (unlisted sources get 0), or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_SAMPLING_HASH_BITS = 64
# Number of hash bits resolved by each step of the search for a source's sampling cutoff.
_STEP_BITS = 12


@dataclass(frozen=True)
class Mix:
    """A sampling plan that sets the number of copies of each document. Created by :func:`plan_mix`."""

    docs: DataFrame
    measured: DataFrame
    plan: LookupTable
    seed: int

    def sources(self) -> DataFrame:
        """Return each ``source`` with its ``weight``, and its ``source_size`` and ``target`` in words."""
        return self.plan.rows.select("key.source", "weight", "source_size", "target")

    def allocation(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source`` and ``size``, its source's size and target, and its ``copies``."""
        stats_with_plan = self.plan.join(self.measured)
        copies = _copy_count(col("draw")).alias("copies")
        return stats_with_plan.select(
            "doc_id", "key.source", "size", "source_size", "target", copies
        )

    def documents(self, epoch_column: str | None = None) -> DataFrame:
        """Return the mixed corpus with one row per sampled copy, numbered from 0 in ``epoch_column`` if given."""
        docs_with_plan = join_by_computed_key(
            self.docs, struct("source"), self.plan, "inner"
        )
        copy_counts = docs_with_plan.select(
            "row",
            _copy_count(_sampling_hash(self.seed, "row.doc_id", "row.text")).alias(
                "copies"
            ),
        )
        replicated_docs = copy_counts.filter("copies > 0").select(
            "row", explode_part_indices("copies").alias("epoch")
        )
        return unpack_rows(
            replicated_docs, **({epoch_column: col("epoch")} if epoch_column else {})
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` times the corpus word count. Words are delimited by ASCII whitespace.

    Each source's sampled word count is within half a document of its target, and the same seed selects the same
    documents regardless of input partitioning. If the caps cannot fill the budget, every weighted source gets its
    cap. Null is treated as a regular source, and a source without words gets no allocation. Rows with the same id and
    text are sampled together. No text is shuffled, and there is no limit on the number of sources.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "A mix needs weights, and neither they nor its budget or epochs may be negative"
        )
    word_count = regexp_count(text_or_empty(), lit(r"\S+")).cast("long").alias("size")
    sampling_hash = _sampling_hash(seed, "doc_id", "text").alias("draw")
    doc_stats = checkpoint_compactly(
        docs.select("doc_id", struct("source").alias("key"), word_count, sampling_hash)
    )

    source_sizes = doc_stats.groupBy("key").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources = checkpoint_compactly(_with_weights(source_sizes, weights))
    targets = sources.withColumn(
        "target", _allocate_by_water_filling(sources, budget, max_epochs)
    ).withColumn("epochs", coalesce(floor(try_divide("target", "source_size")), lit(0)))
    plan = lookup_join(
        targets, _find_sampling_cutoffs(doc_stats, targets), "key", "left"
    )
    return Mix(docs, doc_stats, LookupTable(plan, "key"), seed)


def _sampling_hash(seed: int, id_column: str, text_column: str) -> Column:
    return xxhash64(lit(seed), id_column, text_column)


def _copy_count(sampling_hash: Column) -> Column:
    is_sampled = (sampling_hash < col("last_draw")) | (
        (sampling_hash == col("last_draw")) & col("takes_last")
    )
    return col("epochs") + when(is_sampled, 1).otherwise(0)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = col("key.source")
    if isinstance(weights, Mapping):
        weight_cases = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ranked_sources = with_row_numbers(sources, "rank", [source.asc_nulls_last()])
    weight_array = lit([float(weight) for weight in weights])
    return ranked_sources.withColumn(
        "weight", weight_array[col("rank") % len(weights)]
    ).drop("rank")


def _allocate_by_water_filling(
    sources: DataFrame, budget: float, max_epochs: float
) -> Column:
    """Compute source targets by raising the water level (words per unit weight) until no more sources hit their cap."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, previous_capped_count = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        budget_words, capped_count, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size") * float(budget),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= previous_capped_count or not uncapped_weight:
            return least(cap, weight * level)
        level = max(level, (budget_words - capped_words) / uncapped_weight)
        previous_capped_count = capped_count


def _find_sampling_cutoffs(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the cutoff hash (``last_draw``) that fills each source's fractional epoch, inclusive if ``takes_last``.

    The search drills down through progressively narrower hash buckets, avoiding a full sort of a source's documents.
    """
    max_doc_count = targets.agg(F.max("documents")).first()[0] or 0
    num_steps = min(max_doc_count.bit_length(), _SAMPLING_HASH_BITS - 1) // _STEP_BITS
    remaining_words = col("target") - col("epochs") * col("source_size")
    cutoffs = targets.select(
        "key", lit(0).alias("band"), remaining_words.alias("missing")
    )
    bucket = lit(0)
    for shift in [
        *(_SAMPLING_HASH_BITS - _STEP_BITS * (step + 1) for step in range(num_steps)),
        0,
    ]:
        candidate_docs = lookup_join(
            doc_stats.withColumn("band", bucket),
            cutoffs.select("key", "band", "missing"),
            ["key", "band"],
        )
        bucket = shiftright("draw", shift)
        bucket_sizes = candidate_docs.groupBy(
            "key", "missing", bucket.alias("band")
        ).agg(F.sum("size").alias("words"))
        preceding_words = coalesce(
            F.sum("words").over(
                preceding_frame(Window.partitionBy("key").orderBy("band"))
            ),
            lit(0),
        )
        cutoffs = bucket_sizes.withColumn(
            "missing", col("missing") - preceding_words
        ).filter("missing > 0 AND missing <= words")
    is_inclusive = 2 * col("missing") >= col("words")
    return cutoffs.select(
        "key", col("band").alias("last_draw"), is_inclusive.alias("takes_last")
    )

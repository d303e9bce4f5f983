"""Personal data (PII) detection by bootstrapping from known identifiers.

The seeds are the e-mail addresses, IP addresses, card numbers and phone numbers that pass strict validation, plus any
values supplied by the caller. Their surrounding words form context patterns, such as ``call <number>``. Patterns and
their co-occurring values form a bipartite graph, which Spark scores iteratively: a pattern is trusted if its values are
mostly labelled with one kind, and a value is labelled if it occurs with trusted patterns. Newly labelled values then
provide evidence for further patterns.
See Agichtein and Gravano, "Snowball: Extracting Relations from Large Plain-Text Collections" (2000).
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    lower,
    nullif,
    product,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from barwright.llm.corpus import (
    make_batch_udf,
    join_by_computed_key,
    row_key,
    unicode_of,
    unpack_rows,
)
from barwright.llm.identifiers import IDENTIFIER_KINDS, mentions
from barwright.operators.joins import LookupTable, lookup_join
from barwright.session import checkpoint_compactly

_MENTIONS_SCHEMA = "mentions array<struct<kind: string, start: long, end: long, value: string, patterns: array<string>>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern scoring and label propagation.

    Attributes:
        min_support: Minimum number of distinct labelled values of one kind that a pattern must occur with.
        min_confidence: Minimum fraction of a pattern's values that must be of that kind.
        unknown_weight: Weight of an unlabelled value as evidence against a pattern; a value of another kind counts 1.
        decay: Confidence multiplier for each hop from pattern to value, which limits semantic drift.
        steps: Maximum number of propagation iterations, each reaching one pattern further from the seeds.
    """

    min_support: int = 3
    min_confidence: float = 0.8
    unknown_weight: float = 0.1
    decay: float = 0.95
    steps: int = 4


@dataclass(frozen=True)
class PersonalData:
    """Result of :func:`find_personal_data`. ``patterns`` holds each trusted pattern's kind, support and confidence."""

    docs: DataFrame
    found: DataFrame
    patterns: DataFrame

    def spans(self) -> DataFrame:
        """Return each row's ``doc_id`` and its ``spans``, sorted by kind and start.

        A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``confidence``. It is
        ``proven`` if it matched a validation rule. Proven spans of different kinds may overlap.
        """
        return self.found.select("key.doc_id", "spans")

    def redacted(self) -> DataFrame:
        """Return the documents with every span replaced by its kind, such as ``[EMAIL]``. Null texts stay null."""

        def redact(
            texts: list[str], spans_per_text: list[list[dict]]
        ) -> Iterator[tuple[str]]:
            for text, spans in zip(texts, spans_per_text, strict=True):
                parts, cursor = [], 0
                for span in sorted(
                    () if spans is None else spans,
                    key=lambda span: (span["start"], -span["end"]),
                ):
                    if span["end"] > cursor:
                        parts += [
                            text[cursor : span["start"]],
                            f"[{span['kind'].upper()}]",
                        ]
                        cursor = span["end"]
                yield ("".join(parts) + text[cursor:],)

        span_lookup = LookupTable(
            self.found.filter(size("spans") > 0).dropDuplicates(["key"]), "key"
        )
        redacted_text = make_batch_udf(redact, "text string")(
            unicode_of("row.text"), "spans"
        )["text"]
        text = when(col("spans").isNull(), col("row.text")).otherwise(redacted_text)
        return unpack_rows(
            join_by_computed_key(self.docs, row_key(self.docs), span_lookup), text=text
        )


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig | None = None,
) -> PersonalData:
    """Detect personal data by scanning each text once and learning patterns across the corpus.

    ``seeds`` may supply additional known ``value``s of any ``kind``. Rule-matched spans are always kept, and an
    inferred value is marked wherever it occurs. Values count once per pattern, so duplicate documents do not inflate
    confidence. Null and empty texts have no spans. Values are stored only as hashes.
    """
    scan_result = make_batch_udf(
        lambda texts: ((mentions(text),) for text in texts), _MENTIONS_SCHEMA
    )(unicode_of())
    hashed_mentions = transform(
        scan_result["mentions"],
        lambda mention: mention.withField("value", _value_hash(mention["value"])),
    )
    scanned_docs = checkpoint_compactly(
        docs.select(row_key(docs).alias("key"), hashed_mentions.alias("mentions"))
    )
    mention_rows = scanned_docs.select("key", inline("mentions"))

    seed_labels = mention_rows.select("value", "kind").dropna()
    if seeds is not None:
        seed_labels = seed_labels.union(
            seeds.select("value", "kind")
            .dropna()
            .select(_value_hash(col("value")), "kind")
        )
    edges = mention_rows.select(
        "value", explode("patterns").alias("pattern")
    ).distinct()
    labels, patterns = _propagate(
        edges,
        seed_labels.withColumn("confidence", lit(1.0)),
        bootstrap or BootstrapConfig(),
    )

    inferred_mentions = lookup_join(
        mention_rows.filter(col("kind").isNull()).drop("kind", "patterns"),
        labels,
        "value",
    )
    inferred_span = _build_span(
        struct("kind", "start", "end"), col("confidence"), proven=False
    )
    annotated_docs = lookup_join(
        scanned_docs,
        inferred_mentions.groupBy("key").agg(collect_set(inferred_span).alias("added")),
        "key",
        "left",
    )
    proven = F.filter("mentions", lambda mention: mention["kind"].isNotNull())
    spans = concat(
        transform(proven, lambda mention: _build_span(mention, lit(1.0), True)),
        coalesce("added", array()),
    )
    sorted_spans = transform(sort_array(spans), lambda span: span.dropFields("rank"))
    return PersonalData(
        docs, annotated_docs.select("key", sorted_spans.alias("spans")), patterns
    )


def _value_hash(value: Column) -> Column:
    """Hash a value, ignoring case, spaces, hyphens and parentheses."""
    return xxhash64(translate(lower(value), " -()", ""))


def _build_span(mention: Column, confidence: Column, proven: bool) -> Column:
    kind_rank = coalesce(
        nullif(array_position(lit(list(IDENTIFIER_KINDS)), mention["kind"]), lit(0)),
        lit(len(IDENTIFIER_KINDS) + 1),
    )
    span_fields = [mention[name].alias(name) for name in ("kind", "start", "end")]
    return struct(
        kind_rank.alias("rank"),
        *span_fields,
        confidence.alias("confidence"),
        lit(proven).alias("proven"),
    )


def _propagate(
    edges: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled values and trusted patterns, iterating until no value is added or the step limit is hit."""
    edges = checkpoint_compactly(edges)
    frequent_patterns = (
        edges.groupBy("pattern")
        .count()
        .filter(col("count") >= bootstrap.min_support)
        .select("pattern")
    )
    edges = checkpoint_compactly(
        lookup_join(edges, frequent_patterns, "pattern", "left_semi")
    )
    labels = checkpoint_compactly(_select_most_likely_kind(seeds))
    label_count, iteration = labels.count(), 0
    while True:
        patterns = LookupTable(
            _find_trusted_patterns(edges, labels, bootstrap), "pattern"
        )
        if iteration == bootstrap.steps:
            return labels, patterns.rows
        noisy_or_confidence = F.round(
            bootstrap.decay * (1 - product(1 - col("confidence"))), 6
        )
        inferred_labels = (
            patterns.join(edges)
            .groupBy("value", "kind")
            .agg(noisy_or_confidence.alias("confidence"))
        )
        labels = checkpoint_compactly(
            _select_most_likely_kind(labels.unionByName(inferred_labels))
        )
        previous_label_count = label_count
        label_count = labels.count()
        iteration = iteration + 1
        if label_count == previous_label_count:
            return labels, patterns.rows


def _select_most_likely_kind(labels: DataFrame) -> DataFrame:
    best_labels = labels.groupBy("value").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best_labels.select("value", "best.kind", "best.confidence")


def _find_trusted_patterns(
    edges: DataFrame, labels: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the patterns whose top-voted kind meets the support and confidence thresholds.

    Confidence is that kind's share of the weighted votes, smoothed by adding one vote to the denominator.
    """
    votes = F.round(
        F.sum(coalesce("confidence", lit(bootstrap.unknown_weight))), 6
    ).alias("votes")
    by_kind = lookup_join(edges, labels, "value", "left").groupBy("pattern", "kind")
    top_kind = F.max(
        when(col("kind").isNotNull(), struct("votes", "kind", "support"))
    ).alias("leading")
    kind_stats = by_kind.agg(votes, count("*").alias("support"))
    pattern_scores = kind_stats.groupBy("pattern").agg(
        top_kind, F.sum("votes").alias("all_votes")
    )
    confidence = F.round(col("leading.votes") / (col("all_votes") + 1), 6).alias(
        "confidence"
    )
    return pattern_scores.select(
        "pattern", "leading.kind", "leading.support", confidence
    ).filter(
        (col("support") >= bootstrap.min_support)
        & (col("confidence") >= bootstrap.min_confidence)
    )

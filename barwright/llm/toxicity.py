"""Score text toxicity by fuzzy matching against a lexicon learned from labelled documents.

Spark counts the toxic and clean documents containing each word and stem, and selects the terms that predict toxicity.
A second pass identifies which fuzzy matches are benign words and estimates a weight for misspellings of each term. A
text's evidence is the total weight of its distinct matches, each scaled by its context window. Logistic regression on
the evidence and the text length converts that into a probability.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode_outer,
    inline,
    inline_outer,
    least,
    left,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    rtrim,
    struct,
    when,
)

from barwright.llm.corpus import make_batch_udf, sample_by_class, unicode_of
from barwright.llm.lexicon import (
    STEM_WILDCARD,
    ContextWindow,
    LexiconAutomaton,
    Term,
    extract_distinct_words,
    plain_letter,
)
from barwright.operators.joins import LookupTable, lookup_join
from barwright.session import checkpoint_and_measure, checkpoint_compactly

_MATCH_SCHEMA = "start: long, end: long, spelling: string, term: string, edits: int, weight: double, context: double"
_STEM_LENGTHS = range(3, 9)
_MAX_TERM_LENGTH = 40
# Multiple forms of a stem in one document are stronger evidence, but cap the count so no long document dominates.
_MAX_STEM_USES = 3
# Prior: about one in this many words is assumed to be toxic.
_PRIOR_ODDS_AGAINST = 2_000
# A term must raise the odds of toxicity by at least this factor, and its G statistic must reach p = 0.001.
_MIN_ODDS_RATIO = 6
_MIN_SIGNIFICANCE = 10.8
# Minimum ratio of a term's significance to the highest in the same document, averaged over its toxic documents.
_MIN_STANDING = 0.25
# Minimum ratio of a stem's toxic count to that of its most frequent longer stem or word.
_MIN_STEM_GAIN = 1.2
# Smoothing: the fraction of a term's occurrences assumed to be misspelt, even if the labelled data contains none.
_MISSPELT_SHARE = 0.1
_NEWTON_STEPS = 50


class Calibration(NamedTuple):
    """Coefficients for the toxicity log odds: ``bias + evidence * log(1 + evidence) + length * log(1 + words)``."""

    bias: float = -4.0
    evidence: float = 3.0
    length: float = -0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with its context window and calibration. Construct it directly or with :func:`fit_toxicity`."""

    terms: Sequence[Term]
    context: ContextWindow = ContextWindow()
    calibration: Calibration = Calibration()

    def assess(self) -> Column:
        """Score ``text`` and return a struct of ``score``, ``evidence``, ``words`` (word count) and ``matches``."""
        terms = [
            term._replace(spelling=_normalize_spelling(term.spelling))
            for term in self.terms
        ]
        automaton = LexiconAutomaton(terms)
        context = self.context
        coefs = self.calibration

        def score_batch(texts: list[str]) -> Iterator[tuple]:
            for word_count, matches in automaton.scan(texts, context):
                max_weights = dict(
                    sorted(
                        (match["spelling"], match["weight"] * match["context"])
                        for match in matches
                    )
                )
                evidence = float(sum(max_weights.values()))
                log_odds = (
                    coefs.bias
                    + coefs.evidence * math.log1p(evidence)
                    + coefs.length * math.log1p(word_count)
                )
                yield (
                    (1 + math.tanh(log_odds / 2)) / 2 if evidence else 0.0
                ), evidence, word_count, matches

        return_schema = f"score double, evidence double, words long, matches array<struct<{_MATCH_SCHEMA}>>"
        return make_batch_udf(score_batch, return_schema)(unicode_of())

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 and the contributing ``matches``, with their offsets in code points.

        Only the ``text`` column is used. Text with no matches, including null or empty text, scores 0.
        """
        assessment = self.assess()
        return docs.withColumns(
            {"score": assessment["score"], "matches": assessment["matches"]}
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.filter(self.assess()["score"] < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[Term] = (),
    sample_documents: int = 10_000,
    max_terms: int = 5_000,
    context: ContextWindow | None = None,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks as ``toxic`` (1) or clean (0), extending ``known_terms``.

    Up to about ``sample_documents`` per class are sampled, then deduplicated by text. The lexicon gets the top
    ``max_terms`` terms by significance and up to as many benign words. Null labels are ignored, and conflicting labels
    resolve to toxic. If either class is missing, training is skipped and only the known terms are used.
    """
    model = ToxicityModel(known_terms, context or ContextWindow())
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = checkpoint_compactly(
        doc_labels.agg((F.max(col("toxic").cast("int")) > 0).alias("toxic"))
    )
    label_counts = dict(doc_labels.groupBy("toxic").count().collect())
    sampled_labels = sample_by_class(
        doc_labels, "toxic", label_counts, sample_documents
    )
    examples = lookup_join(docs.select("doc_id", "text"), sampled_labels, "doc_id")
    texts = examples.groupBy("text").agg(F.max("toxic").alias("toxic"))
    sample, class_sizes = checkpoint_and_measure(
        texts.withColumn("number", monotonically_increasing_id()),
        **_class_count_aggregates(),
    )
    if not all(class_sizes.values()):
        return model

    term_stats = _select_discriminative_terms(sample, class_sizes, max_terms)
    known_spellings = {_normalize_spelling(term.spelling) for term in known_terms}
    terms = [
        term
        for term in _with_misspellings(sample, class_sizes, term_stats, max_terms)
        if term.spelling not in known_spellings
    ]
    model = replace(model, terms=[*known_terms, *terms])
    prior_shift = math.log(label_counts[True] / label_counts[False]) - math.log(
        class_sizes["in_toxic"] / class_sizes["in_clean"]
    )
    return replace(model, calibration=_fit_calibration(model, sample, prior_shift))


def _normalize_spelling(spelling: str) -> str:
    return "".join(
        letter if letter == STEM_WILDCARD else plain_letter(letter)
        for letter in spelling
    )


def _class_count_aggregates() -> dict[str, Column]:
    return {"in_toxic": count_if("toxic"), "in_clean": count_if(~col("toxic"))}


def _count_by_class(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(count.alias(name) for name, count in _class_count_aggregates().items())
    )


def _weight(
    toxic_count: float, clean_count: float, class_sizes: dict[str, int]
) -> float:
    """Return the smoothed log-likelihood ratio of occurring in a toxic versus a clean document, floored at 0."""
    return max(
        math.log(
            toxic_count
            / class_sizes["in_toxic"]
            * class_sizes["in_clean"]
            / (clean_count + 0.5)
        ),
        0.0,
    )


def _extract_terms(sample: DataFrame) -> DataFrame:
    """Explode each document into one row per distinct word and one per stem occurrence, up to ``_MAX_STEM_USES``."""

    def extract_batch(texts: list[str]) -> Iterator[tuple[list[str]]]:
        for words in extract_distinct_words(texts):
            stem_counts = Counter(
                word[:n] + STEM_WILDCARD
                for word in words
                for n in _STEM_LENGTHS
                if n < len(word)
            )
            stems = [
                stem
                for stem, count in stem_counts.items()
                for _ in range(min(count, _MAX_STEM_USES))
            ]
            yield ([word for word in words if len(word) <= _MAX_TERM_LENGTH] + stems,)

    terms = make_batch_udf(extract_batch, "terms array<string>")(unicode_of())["terms"]
    return sample.select("number", "toxic", explode_outer(terms).alias("term")).dropna()


def _select_discriminative_terms(
    sample: DataFrame, class_sizes: dict[str, int], max_terms: int
) -> list[Row]:
    """Return the terms that predict toxicity, with their per-class counts and significance (G statistic)."""
    toxic = col("in_toxic")
    clean = col("in_clean")
    term = col("term")
    prior = class_sizes["in_toxic"] / sum(class_sizes.values())
    g_components = (
        when(count > 0, count * log(count / (toxic + clean) / class_prior)).otherwise(
            0.0
        )
        for count, class_prior in ((toxic, prior), (clean, 1 - prior))
    )
    is_enriched = (
        toxic / class_sizes["in_toxic"]
        >= _MIN_ODDS_RATIO * (clean + 0.5) / class_sizes["in_clean"]
    )
    scored = _count_by_class(_extract_terms(sample), "term").withColumn(
        "significance", 2 * sum(g_components)
    )
    candidates = LookupTable(
        scored.filter(is_enriched & (col("significance") >= _MIN_SIGNIFICANCE)), "term"
    )

    # Benign words in a toxic document and its near duplicates are also enriched, but far less than its toxic terms.
    columns = candidates.rows.columns
    by_doc = candidates.join(_extract_terms(sample.filter("toxic"))).groupBy("number")
    doc_terms = by_doc.agg(
        collect_list(struct(*columns)).alias("terms"),
        F.max("significance").alias("best"),
    )
    relative_significance = avg(col("significance") / col("best")).alias("mean")
    term_stats = (
        doc_terms.select("best", inline("terms"))
        .groupBy(*columns)
        .agg(relative_significance)
    )

    letters = rtrim(term, lit(STEM_WILDCARD))
    stem = concat(
        left(letters, least(F.length(letters) - 1, lit(_STEM_LENGTHS[-1]))),
        lit(STEM_WILDCARD),
    )
    max_child_counts = candidates.rows.groupBy(stem.alias("term")).agg(
        F.max("in_toxic").alias("continued")
    )
    selected = lookup_join(term_stats, max_child_counts, "term", "left").filter(
        (F.round("mean", 9) >= _MIN_STANDING)
        & (toxic >= _MIN_STEM_GAIN * coalesce("continued", lit(0)))
    )
    return (
        selected.select(columns).orderBy(desc("significance"), "term").take(max_terms)
    )


def _with_misspellings(
    sample: DataFrame,
    class_sizes: dict[str, int],
    term_stats: list[Row],
    max_terms: int,
) -> list[Term]:
    """Return the learned terms with exact and fuzzy weights, plus zero-weight entries for benign words they match."""
    assessment = ToxicityModel([Term(row.term) for row in term_stats]).assess()
    matches = sample.select("number", "toxic", inline_outer(assessment["matches"]))
    inexact = matches.filter(col("spelling") != col("term")).select(
        "number", "toxic", "spelling", "term", "edits"
    )
    spellings = checkpoint_compactly(
        _count_by_class(inexact.distinct(), "spelling", "term", "edits")
    )

    toxic = col("in_toxic")
    clean = col("in_clean")
    is_benign = (clean > 1) & (
        toxic / class_sizes["in_toxic"]
        < _MIN_ODDS_RATIO * clean / class_sizes["in_clean"]
    )
    benign_words = (
        spellings.filter(is_benign).orderBy(clean.desc(), "spelling").take(max_terms)
    )
    misspellings = (
        spellings.filter(~is_benign & (col("edits") > 0))
        .groupBy("term")
        .agg(F.sum(toxic), F.sum(clean))
    )
    misspelt_counts = {term: counts for term, *counts in misspellings.collect()}

    terms = [Term(row.spelling, 0.0, 0.0) for row in benign_words]
    for spelling, toxic_count, clean_count, significance in term_stats:
        misspelt_toxic, misspelt_clean = misspelt_counts.get(spelling, (0, 0))
        posterior = 1 / (1 + _PRIOR_ODDS_AGAINST * math.exp(-significance / 2))
        weight = posterior * _weight(toxic_count, clean_count, class_sizes)
        fuzzy_weight = min(
            _weight(
                misspelt_toxic + _MISSPELT_SHARE * toxic_count,
                misspelt_clean,
                class_sizes,
            ),
            weight,
        )
        terms.append(
            Term(
                spelling,
                weight,
                fuzzy_weight if fuzzy_weight > math.log(_MIN_ODDS_RATIO) else 0.0,
            )
        )
    return terms


def _fit_calibration(
    model: ToxicityModel, sample: DataFrame, prior_shift: float
) -> Calibration:
    """Fit the calibration by logistic regression, with a unit-variance Gaussian prior centred on the defaults."""
    scored = sample.select("toxic", model.assess().alias("found"))
    rounded = (
        F.round(log1p(f"found.{name}"), 2).alias(name) for name in ("evidence", "words")
    )
    bins = np.array(
        sorted(
            _count_by_class(
                scored.select("toxic", *rounded), "evidence", "words"
            ).collect()
        )
    )
    features = np.column_stack([np.ones(len(bins)), bins[:, :2]])
    toxic = bins[:, 2]
    total = bins[:, 2:].sum(axis=1)

    prior_mean = np.array(Calibration())
    coefs = prior_mean.copy()
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (toxic - total * probs) - (coefs - prior_mean)
        step = np.linalg.solve(
            (features.T * total * probs * (1 - probs)) @ features
            + np.eye(len(prior_mean)),
            gradient,
        )
        coefs += step / max(np.abs(step).max(), 1)
    bias, evidence, length = coefs.tolist()
    return Calibration(bias + prior_shift, evidence, length)

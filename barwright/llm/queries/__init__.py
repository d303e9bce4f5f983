"""Predefined reports over a directory of corpus tables, each called as ``query(spark, data_dir)``.

Each report runs one operator with default settings over a full table and returns one row per document or page. Where
the result can be expressed in plain SQL, a DuckDB query with the same name is stored alongside this module.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from barwright.functions.columns import alias_columns
from barwright.llm import warc
from barwright.llm.corpus import Corpus, text_or_empty
from barwright.llm.decontamination import find_contamination
from barwright.llm.exact_dedup import ExactDeduplicator, read_document_stream
from barwright.llm.identifiers import IDENTIFIER_KINDS
from barwright.llm.language import fit_language_filters
from barwright.llm.line_dedup import deduplicate_lines
from barwright.llm.mixing import Mix, plan_mix
from barwright.llm.near_dedup import near_duplicates
from barwright.llm.personal_data import find_personal_data
from barwright.llm.sharding import assign_shards, stored_bytes, text_position
from barwright.llm.toxicity import ToxicityModel, fit_toxicity
from barwright.session import scratch_path

NUM_SHARDS = 8
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
WINDOW_WORDS = 10
TOXICITY_THRESHOLD = 0.3


def is_held_out() -> Column:
    """Flag the 25% of document ids that are held out from training for model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def fit_default_toxicity_model(corpus: Corpus) -> ToxicityModel:
    """Fit a toxicity model on the corpus labels, excluding the holdout set."""
    return fit_toxicity(corpus.documents, corpus.labels.filter(~is_held_out()))


def plan_default_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5x the corpus word count, with source weights cycling through 5, 2, 1 and at most two epochs."""
    return plan_mix(docs, weights=(5, 2, 1), budget=1.5, max_epochs=2)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all documents through the deduplicator and report the one kept for each text (the largest id)."""
    job = ExactDeduplicator(spark, scratch_path(spark, "exact-duplicates"))
    job.catch_up(read_document_stream(spark, Corpus(spark, data_dir).path("documents")))
    return job.result().select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validated identifiers per document, and list both validated and discovered spans as ``kind:start:end``."""

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans,
            lambda span: format_string(
                "%s:%d:%d", span["kind"], span["start"], span["end"]
            ),
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    validated_spans = F.filter("spans", lambda span: span["proven"])
    spans_df = find_personal_data(Corpus(spark, data_dir).documents).spans()
    digest = sha2(format_spans(validated_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_spans, IDENTIFIER_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines in the corpus removed."""
    cleaned = deduplicate_lines(
        Corpus(spark, data_dir).documents.select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "text",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near duplicates."""
    components = near_duplicates(
        Corpus(spark, data_dir).documents, SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and return metadata for each record read back through the index."""
    folder = scratch_path(spark, "archives")
    warc.write_archives(Corpus(spark, data_dir).pages, f"{folder}/whole")
    manifest = warc.normalise_archives(spark, f"{folder}/whole", f"{folder}/indexed")
    if corrupt_archive := manifest.filter(col("error").isNotNull()).first():
        raise OSError(f"{corrupt_archive.source} is damaged. {corrupt_archive.error}")

    is_revisit = col("record_type") == "revisit"
    declared_size = regexp_extract("http_headers", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    declared_digest = substring_index("payload_digest", ":", -1)
    return warc.read_archives(warc.read_index(spark, f"{folder}/indexed")).select(
        warc.extract_page_id("record_id").alias("page_id"),
        when(is_revisit, declared_size)
        .otherwise(octet_length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(warc.payload_digest(col("payload")))
        .alias("payload_digest"),
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the language filters on the training split and predict the language of every document."""
    docs = Corpus(spark, data_dir).documents
    predictions = fit_language_filters(docs.filter(~is_held_out())).predict(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of eight size-balanced shards, keeping identical texts together."""
    columns = {
        "size": stored_bytes(),
        "text_crc32": crc32(text_or_empty()),
        "position": text_position(),
    }
    manifest = Corpus(spark, data_dir).documents.select(
        "doc_id", *alias_columns(columns)
    )
    metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(manifest, NUM_SHARDS).select(
        "doc_id", "size", "text_crc32", metric, "shard", "slot", grown_shard
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and summarise the matching items."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents.select("doc_id", "text")
    return find_contamination(docs, corpus.benchmark, window_words=WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the default mix, including repeats."""
    allocation = plan_default_mix(Corpus(spark, data_dir).documents).allocation()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return allocation.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity lexicon on the training split and score every document."""
    corpus = Corpus(spark, data_dir)
    scored = fit_default_toxicity_model(corpus).score(corpus.documents)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


REPORTS = (
    exact_duplicates,
    personal_data_spans,
    deduplicated_lines,
    near_duplicate_components,
    archived_pages,
    predicted_languages,
    shard_assignment,
    benchmark_overlap,
    source_mix,
    toxicity_scores,
)

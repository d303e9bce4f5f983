"""Exact deduplication of a stream of Parquet files, across batches and restarts.

Keyed state is stored in RocksDB and never expires. For each digest it holds the ``doc_id`` and locator (file path and
row index) of the first document seen, but not its text. A document with a known digest is a duplicate candidate:
both texts are read through their locators and compared byte by byte, so hash collisions cannot cause data loss.
"""

import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    greatest,
    lit,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.streaming import DataStreamWriter

from barwright.llm.corpus import text_or_empty
from barwright.operators.joins import LookupTable, lookup_join, skew_join
from barwright.operators.skew import HotKeys
from barwright.session import checkpoint_and_measure, checkpoint_compactly
from barwright.sources.dataset import create_empty_df
from barwright.streaming.job import StreamJob

_DOCUMENT_SCHEMA = "doc_id long, text string"
_LOCATOR_SCHEMA = "struct<file: string, row: long>"
_LEDGER_SCHEMA = f"doc_id long, locator {_LOCATOR_SCHEMA}, digest binary, first_id long, first {_LOCATOR_SCHEMA}, collided boolean"
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(text, 256))


def read_document_stream(
    spark: SparkSession, path: str, bytes_per_batch: int = 2**40
) -> DataFrame:
    """Stream documents from a Parquet file or folder. The source files must not be moved or deleted."""
    options = {
        "recursiveFileLookup": "true",
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": bytes_per_batch,
    }
    reader = spark.readStream.schema(_DOCUMENT_SCHEMA).options(**options)
    # The streaming file source only accepts a single file if its path is a glob pattern.
    return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", _escape_glob(str(path))))


class ExactDeduplicator(StreamJob):
    """Streaming job that identifies exact duplicates among the documents from :func:`read_document_stream`.

    Texts are compared byte by byte, and null is treated as empty. Repeated rows are duplicates of each other.
    Map-side aggregation runs before the state update, so frequent texts do not cause skew. Each batch reads its own
    files and any earlier files with the first occurrence of a duplicate candidate, so large batches are most efficient.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        super().__init__(spark, folder)
        self.digest = digest

    def settings(self) -> dict[str, object]:
        return {
            f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.boundedMemoryUsage": "true",
            # Disable preallocation, which reserves megabytes of disk per partition regardless of state size.
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.allowFAllocate": "false",
        }

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        incoming_df = stream.select(
            "doc_id",
            _row_locator().alias("locator"),
            self.digest(text_or_empty()).alias("digest"),
        )
        # current_timestamp() is the batch timestamp, which stays the same when a batch is replayed.
        grouped_by_digest = incoming_df.withColumn("at", current_timestamp()).groupBy(
            "digest"
        )
        state_df = grouped_by_digest.agg(
            F.min(struct("at", "doc_id", "locator")).alias("earliest"),
            count("*").alias("seen"),
        )
        combined_df = state_df.filter("seen > 1").unionByName(
            incoming_df, allowMissingColumns=True
        )
        return combined_df.writeStream.outputMode("update").foreachBatch(self._record)

    def decisions(self) -> DataFrame:
        """Return the append-only ledger of deduplication decisions, with one row per processed document.

        ``doc_id``, ``locator`` and ``digest`` describe the document. ``first_id`` and ``first`` are the id and
        locator of the first document with the same text, so a document is new if ``first`` equals ``locator``.
        ``collided`` is true if a different text with the same digest was seen earlier.
        """
        ledger_dir = self.folder / "ledger"
        if not ledger_dir.exists():
            return create_empty_df(self.spark, _LEDGER_SCHEMA)
        return (
            self.spark.read.schema(_LEDGER_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(ledger_dir.path)
        )

    def result(self) -> DataFrame:
        """Return ``doc_id``, ``locator``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for every document.

        Exactly one row is kept per distinct text: the one with the largest id (nulls last), then the largest locator.
        """
        decisions_df = self.decisions()
        doc_key = struct("doc_id", "locator")
        duplicates_df = decisions_df.filter(col("locator") != col("first"))
        max_doc_key = F.max(
            greatest(
                doc_key,
                struct(col("first_id").alias("doc_id"), col("first").alias("locator")),
            )
        )
        groups_df = duplicates_df.groupBy("first").agg(
            max_doc_key.alias("best"), count("*").alias("copies")
        )
        canonical_key = coalesce("best", doc_key)
        return lookup_join(decisions_df, groups_df, "first", "left").select(
            "doc_id",
            "locator",
            "digest",
            canonical_key["doc_id"].alias("keep_id"),
            (coalesce("copies", lit(0)) + 1).alias("group_size"),
            (canonical_key["locator"] == col("locator")).alias("kept"),
        )

    def kept_documents(self) -> DataFrame:
        """Return ``doc_id`` and ``text`` of the deduplicated documents, one per distinct text."""
        return _with_texts(
            self.result().filter("kept").select("doc_id", "locator")
        ).select("doc_id", "text")

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the batch even if it is already in the ledger, because evaluation commits its state.
        batch_df = checkpoint_compactly(batch_df)
        target_dir = self.folder / "ledger" / f"batch-{batch_id}"
        if target_dir.exists():
            return
        incoming_df = batch_df.filter(col("seen").isNull()).select(
            "doc_id", "locator", "digest"
        )
        first_seen_df = batch_df.filter(col("seen").isNotNull()).select(
            "digest", "earliest.doc_id", "earliest.locator"
        )
        joined_df = lookup_join(
            incoming_df,
            first_seen_df.toDF("digest", "first_id", "first"),
            "digest",
            "left",
        )
        is_candidate = coalesce(col("first") != col("locator"), lit(False))
        new_doc_columns = {
            "first_id": col("doc_id"),
            "first": col("locator"),
            "collided": lit(False),
        }
        decisions_df = (
            joined_df.filter(~is_candidate)
            .withColumns(new_doc_columns)
            .unionByName(self._verified(joined_df.filter(is_candidate)))
        )

        staging_dir = self.folder / "unfinished" / uuid.uuid4().hex
        decisions_df.write.parquet(staging_dir.path)
        target_dir.parent.make_folder()
        staging_dir.move_to(target_dir)

    def _verified(self, candidates_df: DataFrame) -> DataFrame:
        """Compare each duplicate candidate byte by byte with the first document seen for its digest."""
        originals_df = _with_texts(
            candidates_df.select(col("first").alias("locator")).distinct()
        ).toDF("first", "original")
        pairs_df = skew_join(
            _with_texts(candidates_df),
            originals_df,
            ["first"],
            hot_keys=HotKeys.of(candidates_df, ["first"]),
        )
        verified_df, metrics = checkpoint_and_measure(
            pairs_df.select(
                *candidates_df.columns,
                (col("text") != col("original")).alias("collided"),
            ),
            collisions=count_if("collided"),
        )
        if not metrics["collisions"]:
            return verified_df
        return verified_df.filter(~col("collided")).unionByName(
            self._regrouped(verified_df.filter("collided"))
        )

    def _regrouped(self, collisions_df: DataFrame) -> DataFrame:
        """Resolve hash collisions by grouping on the full text, including collisions from earlier batches."""
        prior_collisions_df = self.decisions().filter(
            col("collided") & (col("locator") == col("first"))
        )
        all_collisions_df = collisions_df.withColumn("is_new", lit(True)).unionByName(
            prior_collisions_df.withColumn("is_new", lit(False))
        )
        texts_df = _with_texts(all_collisions_df)
        first_seen_df = texts_df.groupBy("text").agg(
            F.min(struct("is_new", "doc_id", "locator")).alias("earliest")
        )
        regrouped_df = lookup_join(texts_df.filter("is_new"), first_seen_df, "text")
        first_seen_columns = {
            "first_id": col("earliest.doc_id"),
            "first": col("earliest.locator"),
        }
        return regrouped_df.withColumns(first_seen_columns).select(
            *collisions_df.columns
        )


def _row_locator() -> Column:
    return struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    )


def _with_texts(df: DataFrame) -> DataFrame:
    """Add ``text`` by looking up each row's unique ``locator``, reading only the referenced files."""
    lookup_table = LookupTable(df, "locator")
    files = lookup_table.rows.agg(collect_set("locator.file")).first()[0]
    if not files:
        return lookup_table.rows.withColumn("text", lit(""))
    source_df = df.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(
        *(_escape_glob(unquote(file)) for file in files)
    )
    return lookup_table.join(
        source_df.select(_row_locator().alias("locator"), text_or_empty().alias("text"))
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)

"""Readers for text corpus tables, and helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pandas_udf,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from barwright.operators.joins import LookupTable
from barwright.session import Setting

_SAMPLING_BUCKETS = 2**40
_ARROW_BATCH_BYTES = Setting(
    "spark.sql.execution.arrow.maxBytesPerBatch", 4 * 1024 * 1024
)


@dataclass(frozen=True)
class Corpus:
    """A folder of tables, each a Parquet file or folder named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    @cached_property
    def documents(self) -> DataFrame:
        """The documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @cached_property
    def labels(self) -> DataFrame:
        """Toxicity labels for a subset of the documents: ``doc_id`` and ``toxic`` (0 or 1)."""
        return self._read("labels")

    @cached_property
    def benchmark(self) -> DataFrame:
        """Benchmark items that must be excluded from the training data: ``item_id`` and ``text``."""
        return self._read("benchmark")

    @cached_property
    def pages(self) -> DataFrame:
        """Raw web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def unicode_of(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def row_key(docs: DataFrame) -> Column:
    """Build a deterministic row key that sorts by ``doc_id``. Only rows equal in all columns share a key."""
    non_text_columns = [
        col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    return struct(
        "doc_id", xxhash64("text", to_json(struct(*non_text_columns))).alias("content")
    )


def join_by_computed_key(
    docs: DataFrame, join_key: Column, lookup_table: LookupTable, how: str = "left"
) -> DataFrame:
    """Join documents to a lookup table on a computed key, nesting their columns in ``row`` to avoid name collisions."""
    [key_name] = lookup_table.keys
    salt_columns = [col("doc_id")] if "doc_id" in docs.columns else []
    return lookup_table.join(
        docs.select(struct("*").alias("row"), join_key.alias(key_name), *salt_columns),
        how,
    )


def unpack_rows(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding or replacing the given ``columns``."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def sample_by_class(
    rows: DataFrame,
    label_column: str,
    class_counts: Mapping[object, int],
    rows_per_class: int,
) -> DataFrame:
    """Downsample each class to about ``rows_per_class`` rows by hashing ``doc_id``. Smaller classes keep all rows."""
    if all(count <= rows_per_class for count in class_counts.values()):
        return rows
    fractions = map_from_arrays(
        lit(list(class_counts)),
        lit([rows_per_class / count for count in class_counts.values()]),
    )
    return rows.where(
        pmod(xxhash64("doc_id"), lit(_SAMPLING_BUCKETS))
        < fractions[col(label_column)] * _SAMPLING_BUCKETS
    )


def make_batch_udf(
    kernel: Callable[..., Iterable[tuple]], return_type: str
) -> Callable[..., Column]:
    """Create a pandas UDF from a function that takes a whole Arrow batch and returns one tuple per row.

    Each batch is copied several times during transfer, and Spark's default size limit suits rows much narrower than
    documents. This therefore lowers the session's Arrow batch size limit unless it has been set explicitly.
    """
    conf = SparkSession.active().conf
    schema = StructType.fromDDL(return_type)
    conf.set(
        _ARROW_BATCH_BYTES.name,
        conf.get(_ARROW_BATCH_BYTES.name, str(_ARROW_BATCH_BYTES.default)),
    )

    def apply_kernel(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            list(kernel(*(column.tolist() for column in columns))), columns=schema.names
        )

    return pandas_udf(apply_kernel, schema)

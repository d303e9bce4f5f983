"""Build training data from a raw corpus: toxicity filtering, near-deduplication, decontamination, mixing, sharding.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes
the full output of the previous stage. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from barwright.llm import queries
from barwright.llm.corpus import Corpus
from barwright.llm.decontamination import drop_contaminated
from barwright.llm.near_dedup import drop_near_duplicates
from barwright.llm.sharding import shard_documents
from barwright.session import scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity lexicon fitted on the corpus labels. Empty documents are kept."""
    return queries.fit_default_toxicity_model(Corpus(spark, sf_dir)).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with a benchmark item. Empty documents are kept."""
    return drop_contaminated(
        docs, Corpus(spark, sf_dir).benchmark, window_words=queries.WINDOW_WORDS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix. Each document appears zero, one or two times under its original ID."""
    return queries.plan_default_mix(docs).documents()


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``. Copies of a document get the same shard but different slots."""
    return shard_documents(docs, queries.NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, writing each output as Parquet to the shared scratch directory and reading it back."""
    docs = Corpus(spark, sf_dir).documents
    scratch_dir = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs

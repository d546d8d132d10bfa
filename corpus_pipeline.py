"""Build training batches from raw documents: filter, deduplicate, decontaminate and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve the document columns. See the operator each stage
calls for how it handles nulls, duplicate ids and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shutterwatch.llm.decontamination import drop_contaminated
from shutterwatch.llm.jaccard import drop_near_duplicates
from shutterwatch.llm.packing import form_batches
from shutterwatch.llm.quality import CompressionClassifier
from shutterwatch.llm.repeats import drop_repeats
from shutterwatch.llm.tokens import Tokenizer
from shutterwatch.runtime.checkpoints import new_checkpoint_path
from shutterwatch.sources.tables import read_input


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop documents that are more likely bad than good."""
    return CompressionClassifier.fit(
        docs, read_input(spark, sf_dir, "labels")
    ).keep_good(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and recompute ``n_chars``."""
    deduped = drop_repeats(docs, min_words=50)
    dtypes = dict(docs.dtypes)
    return (
        deduped.withColumn("n_chars", length("text").cast(dtypes["n_chars"]))
        if "n_chars" in dtypes
        else deduped
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into padded batches and return one row per sequence, with its padded ``input_ids``."""
    return form_batches(docs, Tokenizer.from_file())


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_class),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is written as Parquet to a new subdirectory of ``out_dir`` and read back for the next stage.
    ``out_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    docs = read_input(spark, sf_dir, "documents")
    out_dir = out_dir or new_checkpoint_path(spark, "corpus")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs

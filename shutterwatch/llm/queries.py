"""Predefined jobs built on the corpus operators. Each takes a Spark session and the input table directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    lit,
    struct,
    transform,
)

from shutterwatch.llm.corpus import encode_utf8
from shutterwatch.llm.decontamination import find_leaks, mark_contaminated
from shutterwatch.llm.infilling import FillInMiddle
from shutterwatch.llm.jaccard import jaccard_classes
from shutterwatch.llm.language_model import NgramModel
from shutterwatch.llm.lengths import LengthHistogram
from shutterwatch.llm.neighbours import search_vectors
from shutterwatch.llm.packing import form_batches
from shutterwatch.llm.quality import CompressionClassifier
from shutterwatch.llm.repeats import cut_repeats
from shutterwatch.llm.sharding import assign_shards, record_size
from shutterwatch.llm.simhash import simhash_classes
from shutterwatch.llm.tokens import Tokenizer
from shutterwatch.llm.vector_codes import compress_vectors
from shutterwatch.operators.joins import lookup_join
from shutterwatch.sources.tables import read_input, read_inputs


def _document_bucket(n_buckets: int) -> Column:
    """Hash ``doc_id`` into one of ``n_buckets`` buckets, using CRC32 so that other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_buckets


def _to_hex(number: Column, digits: int) -> Column:
    return format_string(f"%0{digits}x", number)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, holding out a third of the labels for evaluation."""
    documents, labels = read_inputs(spark, data_dir, "documents", "labels")
    held_out = _document_bucket(3) == 1
    classifier = CompressionClassifier.fit(documents, labels.where(~held_out))
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), classifier.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard_classes(
        read_input(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report the removed spans."""
    return cut_repeats(read_input(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all vectors for each vector whose id is divisible by 50."""
    vectors = read_input(spark, data_dir, "embeddings")
    return search_vectors(vectors, vectors.where(col("vec_id") % 50 == 0), k=5)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size, with a checksum for verification."""
    manifest = [
        col("doc_id"),
        record_size().alias("size"),
        crc32(encode_utf8()).alias("text_crc32"),
    ]
    return assign_shards(
        read_input(spark, data_dir, "documents"), shards=16, carry=manifest
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under trigram and unigram models trained on 90% of the corpus."""
    documents = read_input(spark, data_dir, "documents")
    held_out = _document_bucket(10) == 0
    model = NgramModel.fit(documents.where(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of document token counts, with totals, truncated totals and all percentiles."""
    histogram = LengthHistogram.of(
        read_input(spark, data_dir, "documents"), Tokenizer.from_file()
    )
    return histogram.with_quantiles([percent / 100 for percent in range(101)])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which ones."""
    documents, benchmark = read_inputs(spark, data_dir, "documents", "benchmark")
    return mark_contaminated(documents, find_leaks(documents, benchmark))


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch, row and padded ids per sequence of up to 2,048 tokens, in 16 buckets that minimise padding."""
    return form_batches(read_input(spark, data_dir, "documents"), Tokenizer.from_file())


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each embedding to four bytes, and report the quantisation error per vector and per label."""
    codebooks, encoded = compress_vectors(
        read_input(spark, data_dir, "embeddings"), carry=["label"]
    )
    # Wrap the label in a struct to make the join key null-safe.
    encoded = encoded.withColumn("group", struct("label"))
    label_errors = encoded.groupBy("group").agg(F.sum("error").alias("label_error"))
    return lookup_join(encoded, label_errors, ["group"], "vec_id", "inner").select(
        "vec_id",
        array_join(transform("codes", lambda code: _to_hex(code, 2)), "").alias("code"),
        "error",
        "label_error",
        lit(codebooks.digest()).alias("codebooks_sha256"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format and split points, with digests to verify the round trip."""
    return FillInMiddle().rearrange(read_input(spark, data_dir, "documents")).digests()


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash of three-word shingles, and cluster by a Hamming distance of at most two."""
    clusters = simhash_classes(
        read_input(spark, data_dir, "documents"), shingle_words=3, radius=2
    )
    return clusters.withColumn("fingerprint", _to_hex(col("fingerprint"), 16))

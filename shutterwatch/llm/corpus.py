"""Helpers for document DataFrames, which must have an integer ``doc_id`` column and a ``text`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json

from shutterwatch.functions.expressions import named
from shutterwatch.llm.joins import broadcast_if_small


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Deduplicate on ``key`` so that operators can use it as a primary key.

    Rows with a null id are dropped. Among rows that share an id, the one with the greatest ``text`` is kept.
    The check for duplicates shuffles only the ids.
    """
    non_null_rows = df.where(col(key).isNotNull())
    duplicate_ids = non_null_rows.groupBy(key).count().where("count > 1").select(key)
    if duplicate_ids.isEmpty():
        return non_null_rows
    duplicate_ids = broadcast_if_small(duplicate_ids)
    row = struct(*map(named, df.columns))
    max_row = max_by(row, struct("text", to_json(row))).alias("row")
    deduplicated = (
        non_null_rows.join(duplicate_ids, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return deduplicated.unionByName(non_null_rows.join(duplicate_ids, key, "left_anti"))


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def select_encoded_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as UTF-8 bytes."""
    return documents.select(col("doc_id").cast("long"), encode_utf8().alias("text"))


def exclude_documents(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded_ids``, preserving all columns and their order."""
    filtered = documents.join(
        broadcast_if_small(excluded_ids.select("doc_id")), "doc_id", "left_anti"
    )
    return filtered.select(*map(named, documents.columns))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name

"""Join keys for matching results back to documents, even when ids are null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when, xxhash64


def document_key() -> Column:
    """Build the ``key`` struct from the id and a text hash. Using a struct makes joins null-safe."""
    # Stored keys have nullable fields. Match their nullability to avoid a cast and a shuffle in joins.
    text_hash = when(col("text").isNotNull(), xxhash64("text"))
    return struct("doc_id", text_hash.alias("text_hash")).alias("key")


def key_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in ``row`` to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))

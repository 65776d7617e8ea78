"""Schemas and readers for the corpus tables, stored as ``NAME.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from spokewise.sources.tables import path

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plain-text documents with their language and source metadata."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw crawled web pages."""
    return spark.read.schema(PAGES_SCHEMA).parquet(path(data_dir, "pages"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read benchmark items that must be excluded from the training data."""
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(path(data_dir, "benchmark"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read annotators' quality and toxicity labels (0 or 1) for a subset of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(path(data_dir, "labels"))

"""Jobs that run the operators on the corpus tables in a directory, using production parameters."""

from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from spokewise.llm.batches import map_column
from spokewise.llm.bpe import Tokenizer, encode
from spokewise.llm.decontamination import contamination_report, find_benchmark_items
from spokewise.llm.html_extraction import (
    extract_main_text,
    labelled_pages,
    train_block_classifier,
)
from spokewise.llm.language import identify_languages, train_language_model
from spokewise.llm.quality import grades_from_labels, score_quality, train_quality_model
from spokewise.llm.simhash import near_duplicate_groups
from spokewise.llm.substrings import remove_repeated_substrings
from spokewise.llm.tables import read_benchmark, read_documents, read_labels, read_pages
from spokewise.llm.token_counts import length_histogram, with_suffix_sums

MIN_QUALITY_GRADE = 3


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_length_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, and the tokens retained under each context limit."""
    return with_suffix_sums(
        length_histogram(read_documents(spark, data_dir), Tokenizer.load())
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a fifth of the ids held out to measure accuracy."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated passages, and hash the remaining text."""
    deduplicated = remove_repeated_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    classifier = train_block_classifier(labelled_pages(spark))
    pages = extract_main_text(read_pages(spark, data_dir), classifier)
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with its closest match."""
    docs = read_documents(spark, data_dir)
    return contamination_report(
        docs, find_benchmark_items(docs, read_benchmark(spark, data_dir))
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    tokenizer = Tokenizer.load()

    def compute_digests(token_ids: np.ndarray) -> tuple[int, str, str]:
        packed = token_ids.astype("<u4").tobytes()
        decoded = tokenizer.decode(token_ids)
        return len(token_ids), sha256(packed).hexdigest(), sha256(decoded).hexdigest()

    schema = "n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"
    digests = map_column(compute_digests, encode("text", tokenizer), schema).alias(
        "digests"
    )
    return (
        read_documents(spark, data_dir)
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document from 0 to 3, and flag those likely to be well written and non-toxic."""
    docs = read_documents(spark, data_dir)
    model = train_quality_model(docs, grades_from_labels(read_labels(spark, data_dir)))
    scored = score_quality(docs, model, min_grade=MIN_QUALITY_GRADE)
    return scored.select("doc_id", "expected_grade", "tail_probability", "keep")


JOBS = {
    job.__name__: job
    for job in (
        near_duplicates,
        token_length_table,
        document_languages,
        repeated_passages,
        page_texts,
        benchmark_contamination,
        token_round_trip,
        document_quality,
    )
}

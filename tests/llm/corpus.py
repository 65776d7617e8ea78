"""Small synthetic text corpora for the tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spokewise.llm.tables import DOCUMENTS_SCHEMA
from tests.support import make_df

SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni mo ro ya".split(),
    "sz": "sz cz rz ów ść dz ie wy prz ło".split(),
    "el": "κα λη με ρα το πο σι νε θα".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "12345 67890 !!!",
    "no\xa0break spaces\x85here",
    "nul\x00 and <|endoftext|> and 😀👍🏽",
    "日本語のテキストには空白がありません。",
    "İstanbul STRASSE straße ǅ",
    "x" * 5_000,
    "la " * 2_000,
]


def generate_text(seed: int, num_words: int, language: str = "ka") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text`` with three partitions."""
    return make_df(spark, "doc_id BIGINT, text STRING", enumerate(texts)).repartition(3)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame with the full documents schema from (ID, text, language) rows."""
    full_rows = (
        (*row, "test", None if row[1] is None else len(row[1])) for row in rows
    )
    return make_df(spark, DOCUMENTS_SCHEMA, full_rows)


def read_sorted_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table and return its rows sorted by the first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()

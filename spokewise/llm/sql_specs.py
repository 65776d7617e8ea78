"""DuckDB SQL reference implementations of corpus jobs, used in tests to verify Spark results."""

from importlib.resources import files

REPEATED_PASSAGES = (files(__package__) / "sql/repeated_passages.sql").read_text(
    encoding="utf-8"
)

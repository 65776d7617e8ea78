"""Tests that the pipeline removes injected bad data, keeps clean documents and handles edge cases."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from spokewise.llm.__main__ import main
from spokewise.llm.jobs import JOBS
from spokewise.llm.tables import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    PAGES_SCHEMA,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, rows

ITEM = generate_text(-1_000, 20)
PASSAGE = generate_text(-2_000, 60)
CLEAN_DOCS = [
    (n, generate_text(n, 80, lang), lang) for n, lang in enumerate(20 * ["ka", "sz"])
]
# Column names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row version bounds cut wanted their_id other_2 anchor first end fingerprint component_id "
    "score lang_pred label draw count n_words n_removed removed matches item_id text_hash _salt "
    "token_ids n_tokens odd.name"
).split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    dirty_docs = [
        (100, None, "ka"),
        (101, "404 - 500", "ka"),
        (102, CLEAN_DOCS[0][1], "ka"),
        (103, CLEAN_DOCS[2][1].upper().replace(" ", "\n"), None),
        (104, f"{generate_text(104, 200)} {PASSAGE}", "ka"),
        (105, f"{PASSAGE} {generate_text(105, 200)}", None),
        (106, PASSAGE, "ka"),
        (107, f"{generate_text(107, 50)} {ITEM.replace(' ', ' and ', 1)}", "ka"),
    ]
    documents(spark, CLEAN_DOCS + dirty_docs).write.parquet(f"{path}/documents.parquet")
    make_df(spark, BENCHMARK_SCHEMA, [(1, ITEM), (2, None)]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_removes_bad_data_and_keeps_clean_documents(spark, folder, tokenizer):
    actual = rows(corpus_pipeline.run(spark, folder))
    expected = {doc_id: text for doc_id, text, _ in CLEAN_DOCS}
    expected |= {104: f"{generate_text(104, 200)} ", 105: generate_text(105, 200)}
    assert {
        doc_id: tokenizer.decode(np.array(ids)).decode() for doc_id, ids, _ in actual
    } == expected
    assert [count for *_, count in actual] == [len(ids) for _, ids, _ in actual]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, folder, name
):
    edge_case_rows = [(200 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs_df = documents(
        spark,
        [
            *CLEAN_DOCS,
            *edge_case_rows,
            *edge_case_rows,
            (None, generate_text(300, 50), "ka"),
            (None, None, None),
        ],
    )
    wide_df = docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))

    def run_stage(df):
        return dict(corpus_pipeline.STAGES)[name](spark, df, folder).toArrow()

    with ThreadPoolExecutor() as pool:
        baseline, wide_result, empty_result = pool.map(
            run_stage, [docs_df, wide_df, docs_df.limit(0)]
        )
    assert {None, *range(len(CLEAN_DOCS))} <= set(baseline["doc_id"].to_pylist())
    projected = wide_result.select(baseline.column_names)
    assert sorted(map(repr, projected.to_pylist())) == sorted(
        map(repr, baseline.to_pylist())
    )
    assert (empty_result.num_rows, empty_result.column_names) == (
        0,
        baseline.column_names,
    )
    if name != corpus_pipeline.STAGES[-1][0]:
        assert (baseline.column_names, wide_result.column_names) == (
            docs_df.columns,
            wide_df.columns,
        )
        assert {
            value
            for column in CONFLICTING_COLUMNS
            for value in wide_result[column].to_pylist()
        } == {"mine"}


def test_all_jobs_handle_empty_tables(spark, tmp_path):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "pages": PAGES_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
        "labels": LABELS_SCHEMA,
    }
    for name, schema in schemas.items():
        make_df(spark, schema, []).write.parquet(f"{tmp_path}/{name}.parquet")
    with ThreadPoolExecutor() as pool:
        assert not any(
            pool.map(lambda job: rows(job(spark, str(tmp_path))), JOBS.values())
        )


def test_job_runs_from_command_line(spark, folder, tmp_path):
    main(
        [
            "benchmark_contamination",
            "--data",
            folder,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert rows(report_df.filter("contaminated")) == [(107, True, 1, 1, 1)]

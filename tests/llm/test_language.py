"""Tests for language identification, evaluated on held-out texts."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from spokewise.llm import jobs
from spokewise.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from spokewise.llm.sparse_learning import ElasticNetPenalty
from spokewise.llm.tables import read_documents
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_documents_df,
    generate_text,
    read_sorted_rows,
)
from tests.support import rows

LANGUAGES = list(SYLLABLES)


def make_labelled_docs(count):
    return [
        (n, generate_text(n, 20, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "zz", "zz"),
        (100, None, "zz"),
        (101, "123", "zz"),
        (102, "zz", None),
    ]
    return train_language_model(
        documents(
            spark, [*make_labelled_docs(90), *make_labelled_docs(3), *edge_case_rows]
        )
    )


@pytest.fixture(scope="module")
def sample_result(spark, sample_dir):
    return rows(jobs.document_languages(spark, sample_dir))


def test_identifies_language_of_held_out_sample_documents(sample_result, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sorted_rows(sample_dir, "documents")
    }
    assert [row[:2] for row in sample_result] == [
        (n, crc32(b"%d" % n) % 5 == 0) for n in labels
    ]
    held_out_results = [
        (lang == labels[n], score)
        for n, is_held_out, lang, score in sample_result
        if is_held_out
    ]
    accuracy, confidence = np.mean(held_out_results, axis=0)
    assert accuracy >= 0.98 and abs(confidence - accuracy) < 0.02


def test_held_out_documents_do_not_leak_into_training(
    spark, sample_dir, sample_result, tmp_path
):
    is_held_out = col("doc_id").isin([row[0] for row in sample_result if row[1]])
    corrupted_columns = {
        name: when(is_held_out, "qq").otherwise(col(name)) for name in ("text", "lang")
    }
    docs_df = read_documents(spark, sample_dir).withColumns(corrupted_columns)
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rerun_result = rows(
        jobs.document_languages(spark, str(tmp_path)).filter("NOT held_out")
    )
    assert rerun_result == [row for row in sample_result if not row[1]]


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    docs_df = make_documents_df(
        spark, [None, "", "12 + 34 = 46 😀", generate_text(500, 8, "el")]
    )
    predictions = rows(identify_languages(docs_df, model).drop("text"))
    assert (
        predictions[:3] == [(n, "und", 0.0) for n in range(3)]
        and predictions[3][1] == "el"
    )
    assert rows(filter_by_language_score(docs_df, model).select("doc_id")) == [(3,)]
    assert model.languages == sorted(LANGUAGES)


def test_predict_does_not_truncate_long_text(model):
    assert model.predict("1 " * 300_000 + generate_text(600, 300, "sz"))[0] == "sz"


def test_text_in_unknown_script_is_rejected(spark, model):
    assert filter_by_language_score(
        make_documents_df(spark, ["это совсем другой язык"]), model
    ).isEmpty()


def test_learns_rare_language_with_capped_training_examples(spark):
    common_docs = [(n, generate_text(n, 20), "ka") for n in range(600)]
    rare_docs = [(n, generate_text(n, 20, "sz"), "sz") for n in range(600, 604)]
    model = train_language_model(
        documents(spark, common_docs + rare_docs), max_examples=20
    )
    assert model.predict(generate_text(999, 20, "sz"))[0] == "sz"


def test_scores_are_calibrated_with_25_percent_label_noise(spark):
    def make_noisy_doc(n):
        true_lang, wrong_lang = ("ka", "sz") if n % 2 else ("sz", "ka")
        return (
            n,
            generate_text(n, 10, true_lang),
            wrong_lang if crc32(b"%d" % n) % 4 == 0 else true_lang,
        )

    model = train_language_model(documents(spark, map(make_noisy_doc, range(2_000))))
    predictions = [
        (*model.predict(text), lang)
        for _, text, lang in map(make_noisy_doc, range(2_000, 3_000))
    ]
    accuracy = np.mean([predicted == lang for predicted, _, lang in predictions])
    assert np.mean([score for _, score, _ in predictions]) == pytest.approx(
        accuracy, abs=0.06
    )


def test_stronger_l1_penalty_increases_sparsity(spark, model):
    sparser_model = train_language_model(
        documents(spark, make_labelled_docs(90)), penalty=ElasticNetPenalty(0.2, 0.01)
    )
    assert (
        0
        < np.count_nonzero(sparser_model.weights)
        < np.count_nonzero(model.weights) / 2
    )
    assert sparser_model.predict(generate_text(700, 20, "sz"))[0] == "sz"


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs_df = documents(spark, [(1, "words", None), (2, "42", None), (3, None, None)])
    model = train_language_model(docs_df)
    assert rows(
        identify_languages(docs_df, model).select("lang_pred", "score")
    ) == 3 * [("und", 0.0)]
    assert rows(filter_by_language_score(docs_df, model).select("doc_id")) == [(1,)]

import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tickloom.llm.language import drop_rejected, fit_languages, with_language
from tickloom.llm.queries import document_languages
from tickloom.operators.tables import create_small_dataframe

# Synthetic languages. The last one uses two scripts, so it needs more than one centroid.
SYLLABLES = [
    ("aa", "ta re mi so lu ken dor"),
    ("bb", "sch ung ver ß öl ich"),
    ("cc", "ka pu zy wo ja"),
    ("cc", "ка пу зы во я"),
]
UNKNOWN_LANGUAGE_TEXT = generate_text(0, 80, "αλ φα βη τα γα μα")
SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(n, 20 + 5 * n, syllables), lang)
        for lang, syllables in SYLLABLES
        for n in range(30)
    ]
    rows += [(None, "dd"), ("12 + 3", "dd"), (UNKNOWN_LANGUAGE_TEXT, None), *rows[:3]]
    return with_conflicting_columns(create_small_dataframe(spark, rows, SCHEMA))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_languages(labelled, sample_size=40)


def test_classifies_unseen_texts_with_high_scores(spark, model):
    rows = [
        (generate_text(100 + n, 150, syllables), lang)
        for lang, syllables in SYLLABLES
        for n in range(5)
    ]
    results = with_language(
        create_small_dataframe(spark, rows, SCHEMA), model
    ).collect()
    assert all(row.lang_pred == row.lang and not row.rejected for row in results)
    assert all(0.9 < row.score <= 1 for row in results)
    assert (
        set(model.languages) == {"aa", "bb", "cc"} and model.languages.count("cc") > 1
    )


def test_model_is_independent_of_partitioning(labelled, model):
    refitted_model = fit_languages(labelled.repartition(5), sample_size=40)
    assert np.array_equal(refitted_model.centroids, model.centroids)


def test_handles_edge_case_rows_and_drops_rejected(spark, model):
    mixed_language_text = generate_text(1, 2_000, SYLLABLES[0][1]) + generate_text(
        2, 300_000, SYLLABLES[1][1]
    )
    texts = [
        None,
        "",
        " 12 _ ²!",
        UNKNOWN_LANGUAGE_TEXT,
        "KENDOR",
        "KENDOR",
        mixed_language_text,
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "Score"
    )
    results = (
        with_language(docs, model).select("lang_pred", "score", "rejected").collect()
    )
    assert results[:3] == [("und", 0.0, True)] * 3
    assert results[3].rejected and results[3].lang_pred in model.languages
    assert [row.lang_pred for row in results[4:]] == ["aa", "aa", "bb"]

    accepted = drop_rejected(docs, model)
    assert (
        accepted.columns == docs.columns
        and [row.text for row in accepted.collect()] == texts[4:]
    )
    assert_input_columns_preserved(accepted.collect(), "Score")
    assert with_language(docs.filter("false"), model).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    model = fit_languages(create_small_dataframe(spark, [], SCHEMA))
    assert with_language(documents(spark, [(1, "words")]), model).first()[2:] == (
        "und",
        0.0,
        True,
    )


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    docs_by_id = {row["doc_id"]: row for row in read_sample_rows(data_dir, "documents")}
    high_quality_ids = {
        row["doc_id"] for row in read_sample_rows(data_dir, "labels") if row["quality"]
    }
    results = document_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in results
    )
    results = [
        row
        for row in results
        if docs_by_id[row.doc_id]["text"] and docs_by_id[row.doc_id]["lang"]
    ]
    is_correct = [
        row.lang_pred == docs_by_id[row.doc_id]["lang"]
        for row in results
        if row.held_out
    ]
    assert np.mean(is_correct) > 0.98
    assert (
        np.mean([row.rejected for row in results if row.doc_id in high_quality_ids])
        < 0.005
    )

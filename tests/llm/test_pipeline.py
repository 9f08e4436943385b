from collections import Counter

import pytest
from pyarrow import parquet

import corpus_pipeline
from tests.llm.corpus import (
    assert_input_columns_preserved,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tickloom.llm.encoding import decode
from tickloom.llm.tables import materialize
from tickloom.llm.vocabulary import load_vocabulary
from tickloom.operators.tables import create_small_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_handles_its_cases_and_preserves_clean_documents(spark):
    clean = {n: generate_text(n, 100 + n) for n in range(60)} | {
        None: generate_text(60, 80),
        61: generate_text(61, 40_000),
    }
    invalid = {
        100: None,
        101: "",
        102: "404 !!!",
        103: generate_text(0, 90, "αλ φα βη τα"),
    }
    duplicates = {110: clean[1], 111: clean[2].upper(), 112: f"{clean[3]} ta re"}
    passage = f"|{generate_text(70, 60)}|"
    unique_prefixes = {
        120: f"{generate_text(71, 99)}a",
        121: f"{generate_text(72, 99)}b",
    }
    with_passage = {n: text + passage for n, text in unique_prefixes.items()} | {
        122: passage
    }
    texts = clean | invalid | duplicates | with_passage
    rows = [
        (
            n,
            text,
            None if n in invalid else "xx",
            ["a", "b", None][len(text or "") % 3],
            None,
        )
        for n, text in texts.items()
    ]
    docs = create_small_dataframe(spark, rows + rows[:2], SCHEMA)
    docs = with_conflicting_columns(docs, "score", "spans", "kept")
    stage_outputs = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(
            Counter(map(tuple, docs.select("doc_id", "text").collect()))
        )

    filtered, deduplicated, without_repeats, mixed = stage_outputs
    assert set(filtered) == set((clean | duplicates | with_passage).items())
    assert deduplicated == Counter((clean | with_passage).items())
    assert without_repeats == Counter((clean | unique_prefixes).items())
    word_counts = [
        sum(len(words_of(text)) for _, text in rows.elements())
        for rows in (without_repeats, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=20_000)
    assert set(mixed) <= set(without_repeats) and max(mixed.values()) == 2

    results = decode(
        corpus_pipeline.STAGES[-1][1](spark, docs, ""), load_vocabulary()
    ).collect()
    assert Counter((row.doc_id, row.decoded) for row in results) == mixed
    assert all(row.n_chars == len(row.decoded) for row in results)
    assert all(row.n_tokens == len(row.token_ids) for row in results)
    assert_input_columns_preserved(results, "score", "spans", "kept")


def test_pipeline_handles_empty_input(spark, tmp_path):
    empty_table = create_small_dataframe(spark, [], SCHEMA).toArrow()
    parquet.write_table(empty_table, tmp_path / "documents.parquet")
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.collect() == [] and "token_ids" in encoded_df.columns

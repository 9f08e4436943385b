import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    assert_input_columns_preserved,
    read_sample_rows,
    with_conflicting_columns,
    words_of,
)
from tickloom.llm.mixing import mix_sources, plan_mix
from tickloom.llm.queries import source_mix
from tickloom.operators.tables import create_small_dataframe

SCHEMA = "doc_id bigint, text string, source string"


def compute_reference_targets(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    targets, word_budget = {}, budget * sum(sizes.values())
    while remaining := [source for source in sizes if source not in targets]:
        scale = (word_budget - sum(targets.values())) / (
            sum(weights[source] for source in remaining) or 1
        )
        shares = {source: scale * weights[source] for source in remaining}
        capped = [
            source
            for source in remaining
            if shares[source] > max_copies * sizes[source]
        ]
        targets |= {source: max_copies * sizes[source] for source in capped} or shares
    return targets


def assign_cyclic_weights(sources) -> dict:
    sorted_sources = sorted(sources, key=lambda name: (name is None, name))
    return {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}


def test_sample_source_sizes_are_within_tolerance_of_targets(spark, data_dir):
    docs = {row["doc_id"]: row for row in read_sample_rows(data_dir, "documents")}
    rows_by_source = defaultdict(list)
    for row in source_mix(spark, data_dir).collect():
        doc = docs.pop(row.doc_id)
        assert (
            row.size == len(words_of(doc["text"]))
            and row.taken == row.copies * row.size
        )
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
        rows_by_source[doc["source"]].append(row)
    assert not docs

    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_reference_targets(
        sizes, assign_cyclic_weights(sizes), 1.5, 2
    ).items():
        rows = rows_by_source[source]
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=2e-4
        )
        assert sum(row.taken for row in rows) == pytest.approx(target, rel=0.02)
        tilts = [math.log(row.rate) / row.size for row in rows if 1e-9 < row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_mix_plan_for_edge_cases_is_independent_of_row_order(spark):
    rows = [
        (n, "w " * (n % 40), ["b", "B", None, "é", "😀", "￿"][n % 6])
        for n in range(300)
    ]
    rows += [
        (None, "a b", "b"),
        (None, None, None),
        (7, None, "void"),
        (8, "w " * 300_000, "b"),
    ]
    rows += rows[:30]
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA), "target"
    )
    plan = plan_mix(docs, (3, 1, 2), 0.7).collect()
    shuffled_df = create_small_dataframe(
        spark, random.Random(0).sample(rows, len(rows)), SCHEMA
    ).repartition(5)
    assert Counter(plan) == Counter(plan_mix(shuffled_df, (3, 1, 2), 0.7).collect())

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets = compute_reference_targets(sizes, assign_cyclic_weights(sizes), 0.7, 2)
    expected = [
        (n, len(words_of(text)), sizes[s], round(targets[s], 3)) for n, text, s in rows
    ]
    actual = [
        (row.doc_id, row.size, row.source_size, round(row.target, 3)) for row in plan
    ]
    assert Counter(actual) == Counter(expected)
    assert all(row.copies <= (2 if row.size else 0) for row in plan)


def test_mix_proportions_match_named_source_weights(spark):
    sources = ["hot", "hot", "hot", "rare", None, "unnamed"]
    rows = [(n, "w " * (1 + n * 7 % 50), sources[n % 6]) for n in range(3_000)]
    docs = with_conflicting_columns(create_small_dataframe(spark, rows, SCHEMA))
    mixed_df = mix_sources(
        docs, {"hot": 1, "rare": 2, None: 1}, budget=1.0, max_copies=4
    )
    results = mixed_df.collect()
    word_counts = Counter()
    for row in results:
        word_counts[row.source] += len(words_of(row.text))
    quarter = sum(len(words_of(text)) for _, text, _ in rows) / 4
    assert word_counts == pytest.approx(
        {"hot": quarter, "rare": 2 * quarter, None: quarter}, rel=0.005
    )
    assert max(Counter(results).values()) == 4 and mixed_df.columns == docs.columns
    assert_input_columns_preserved(results)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    docs = create_small_dataframe(spark, [], SCHEMA)
    assert mix_sources(docs, (3, 1, 2)).collect() == []
    with pytest.raises(ValueError, match="negative"):
        plan_mix(docs, {"a": -1})

import random
from collections import Counter
from functools import partial

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    brute_force_groups,
    run_sql_definition,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm import jaccard
from tickloom.llm.jaccard import drop_near_duplicates, incidence_product, jaccard_groups
from tickloom.llm.queries import near_duplicate_documents


def shingle_set(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def similar(a: set, b: set, percent: int) -> bool:
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= percent * (len(a) + len(b) - overlap)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"new{rng.randrange(9)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(0)
    numbers = list(map(str, range(400)))
    texts = [
        apply_random_edits(generate_text(0, 120), rng.randint(0, 4), rng)
        for _ in range(90)
    ]
    texts += [
        apply_random_edits(generate_text(1 + n % 9, 20 + n % 9 * 25), n % 3, rng)
        for n in range(60)
    ]
    # Add a transitive chain, pairs at and just below each threshold, and a widely shared passage.
    texts += [" ".join(numbers[start : start + 100]) for start in range(200, 260, 4)]
    texts += [" ".join(numbers[:count]) for count in (22, 20, 11, 104, 84, 67)]
    texts += [f"{generate_text(20, 60)} {generate_text(30 + n, n)}" for n in range(40)]
    texts += [
        None,
        None,
        "",
        " \n",
        "One",
        "oNE\t",
        "one two",
        "É",
        "é",
        "a " * 9,
        "a " * 90,
    ]
    texts += [generate_text(99, 150_000), generate_text(99, 149_000)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    return [
        *rows,
        *rows[:5],
        (None, texts[0]),
        (None, "no id"),
        (rows[0][0], "a shared id"),
    ]


@pytest.mark.parametrize("shape", [(1, 1), (3, 40), (90, 70)])
def test_incidence_product_counts_overlap_in_dense_and_sparse_columns(shape):
    rng = np.random.default_rng(0)
    left, right = (
        [np.unique(rng.zipf(1.2, rng.integers(60))) for _ in range(n)] for n in shape
    )
    expected = [[len(set(a) & set(b)) for b in right] for a in left]
    assert incidence_product(left, right).tolist() == expected


@pytest.mark.parametrize(("size", "percent", "tile_rows"), [(3, 90, 16), (5, 80, 1024)])
def test_links_and_groups_match_brute_force(spark, size, percent, tile_rows):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows), "n_links").repartition(3)
    results = jaccard_groups(docs, size, percent / 100, tile_rows=tile_rows).collect()

    is_linked = partial(similar, percent=percent)
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingle_set(text, size) for _, text in rows]
    expected = zip(
        ids,
        map(len, shingle_sets),
        brute_force_groups(ids, shingle_sets, is_linked),
        strict=True,
    )
    actual = [
        (row.doc_id, row.n_shingles, (row.n_links, row.component_id)) for row in results
    ]
    assert Counter(actual) == Counter(expected)


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    """Record the number of texts shuffled into tiles in each pass."""
    row_counts, original_tiles = [], jaccard._tiles

    def spy_on_tiles(*args):
        tiles = original_tiles(*args)
        row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(jaccard, "_tiles", spy_on_tiles)
    return row_counts


def test_groups_without_link_counts_match_brute_force(spark, tile_sizes):
    # Each variant matches only the original text, which is usually not in an adjacent block.
    words = generate_text(7, 200).split()
    variants = [
        " ".join(
            f"own{n}" if i in (20, 80, 140) else word for i, word in enumerate(words)
        )
        for n in range(60)
    ]
    rows = [*make_edge_case_rows(), *enumerate([*variants, " ".join(words)], 2000)]
    groups = jaccard_groups(documents(spark, rows), tile_rows=4, count_links=False)

    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingle_set(text, 5) for _, text in rows]
    expected = [
        component_id
        for _, component_id in brute_force_groups(
            ids, shingle_sets, partial(similar, percent=80)
        )
    ]
    actual = groups.select("doc_id", "component_id").collect()
    assert Counter(actual) == Counter(zip(ids, expected, strict=True))
    assert len(tile_sizes) == 2 and "n_links" not in groups.columns


def test_groups_near_duplicates_without_comparing_all_pairs(spark, tile_sizes):
    near_duplicates = documents(
        spark, [(n, f"{generate_text(0, 100)} ending{n}") for n in range(600)]
    )
    groups = jaccard_groups(near_duplicates, tile_rows=20, count_links=False)
    assert groups.groupBy("component_id").count().collect() == [(0, 600)]
    assert sum(tile_sizes) <= 3 * 600


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(0, 200)
    other_text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (5, other_text),
    ]
    rows += [(None, "no id"), (None, "NO ID"), (7, None), (8, None)]
    docs = with_conflicting_columns(documents(spark, rows), "kept")
    deduplicated = drop_near_duplicates(docs)
    results = deduplicated.collect()
    actual = Counter((row.doc_id, row.text and row.text.lower()) for row in results)
    assert actual == Counter(
        [rows[1], (5, other_text), (None, "no id"), (7, None), (8, None)]
    )
    assert deduplicated.columns == docs.columns
    assert_input_columns_preserved(results, "kept")


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard_groups(documents(spark, []), threshold=0)


def test_sample_documents_match_sql_definition(spark, data_dir):
    expected = run_sql_definition(data_dir, "near_duplicate_documents", "documents")
    assert_same_rows(near_duplicate_documents(spark, data_dir), expected)

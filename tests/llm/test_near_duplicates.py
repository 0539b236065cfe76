"""The Jaccard join against a comparison of all pairs."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from wardbook.llm import metric_join, neighbourhoods, queries, voronoi
from wardbook.llm.near_duplicates import jaccard_components

COLUMNS = "n_shingles", "component_id", "n_links"


@pytest.fixture
def steps(monkeypatch):
    """For each way of dividing regions that was used, the largest load that it was given."""
    used = {}

    def noted(step):
        def run(items, *arguments):
            largest = items.groupBy().max("region_load").first()[0]
            used[step.__name__] = max(largest, used.get(step.__name__, 0))
            return step(items, *arguments)

        return run

    for name in ("_split", "_scatter", "_join_in_tiles"):
        monkeypatch.setattr(metric_join, name, noted(getattr(metric_join, name)))
    return used


def generate_similarity_chain(seed, count, step):
    """Texts that each resemble the next, while the ends have nothing in common."""
    words = generate_text(seed, 60 + count * step).split()
    return [" ".join(words[n * step :][:60]) for n in range(count)]


def test_components_and_links_equal_brute_force(spark, data_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        replace_random_words(EDGE_CASE_TEXTS[-1], 0, 300),
        *(
            "ONE",
            "one two",
            "one\ttwo ",
            "one two one",
            "É",
            "é",
            "x" * 40,
            "x" * 39 + "y",
        ),
        *(generate_text("exactly", words) for words in (8, 9, 83, 104)),
        *("again " * 5, "again " * 900),
        *generate_similarity_chain("chain", 40, 5),
        *(
            replace_random_words(generate_text(group, 120), seed, seed % 4)
            for group in range(5)
            for seed in range(9)
        ),
    ]
    random.Random(0).shuffle(texts)
    result = queries.near_duplicate_components(spark, data_dir(texts))
    assert collect_by_doc_id(result, *COLUMNS) == brute_force.jaccard_components(
        dict(enumerate(texts))
    )


@pytest.mark.parametrize(
    ("percent", "count_links"), [(80, True), (55, True), (80, False)]
)
def test_large_regions_are_split_and_tiled(
    spark, monkeypatch, steps, percent, count_links
):
    monkeypatch.setattr(neighbourhoods, "PROBE_FRACTION", 0.2)
    monkeypatch.setattr(neighbourhoods, "SHINGLES_PER_BUCKET", 3000)
    texts = [
        *(
            replace_random_words(generate_text("hot", 150), seed, seed % 5)
            for seed in range(90)
        ),
        *generate_similarity_chain("chain", 90, 3),
        *(
            f"{generate_text('shared', 50)} {generate_text(seed, seed % 12)}"
            for seed in range(40)
        ),
    ]
    result = jaccard_components(
        create_documents_df(spark, texts), percent / 100, 5, count_links, 35_000
    )
    expected = brute_force.jaccard_components(dict(enumerate(texts)), percent)
    assert collect_by_doc_id(result, *COLUMNS) == {
        doc_id: (size, component, links if count_links else None)
        for doc_id, (size, component, links) in expected.items()
    }
    assert steps.keys() >= {"_split", "_join_in_tiles"}


def test_a_long_chain_is_divided_without_comparing_all_with_all(spark, steps):
    result = jaccard_components(
        create_documents_df(spark, generate_similarity_chain("chain", 5000, 6)),
        task_load=200_000,
    )
    assert collect_by_doc_id(result, *COLUMNS) == {
        n: (56, 0, 1 + (0 < n < 4999)) for n in range(5000)
    }
    assert steps.get("_join_in_tiles", 0) < steps["_scatter"] / 10


@pytest.mark.parametrize("seed", range(12))
def test_the_recursion_finds_each_link_exactly_once(seed):
    rng = random.Random(seed)
    threshold = Fraction(4 + seed % 7, 10)
    starts = [rng.randrange(150) for _ in range(150)]
    sets = [
        set(rng.sample(range(start, start + 24), rng.randint(14, 24)))
        for start in starts
    ]
    arrays = [np.array(sorted(one), np.uint64) for one in sets]
    everyone = np.arange(len(sets))
    found = [
        (probes[row], targets[column])
        for probes, targets, linked in voronoi.join(
            arrays, everyone, everyone, threshold
        )
        for row, column in np.argwhere(linked)
    ]
    assert sorted(found) == [
        (i, j)
        for i, one in enumerate(sets)
        for j, other in enumerate(sets)
        if len(one & other) >= threshold * len(one | other)
    ]

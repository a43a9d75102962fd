"""Test the Jaccard and cosine similarity joins against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallybook.llm import jaccard
from tallybook.llm.embeddings import cluster_by_cosine
from tallybook.llm.jaccard import cluster_by_jaccard, deduplicate_by_cluster
from tallybook.llm.linking import find_links
from tests.llm.corpus import (
    brute_force_components,
    documents,
    sort_by_id,
    generate_random_words,
    mutate_words,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_near_duplicate_texts():
    """Generate groups of near-duplicate texts of varying lengths, with a third of all texts in one group.

    Also includes a chain of overlapping texts and many texts that share a common passage.
    """
    rng = random.Random(9)
    texts = []
    for size, copies in [
        (120, 170),
        *(
            (size, 9)
            for size in (1, 4, 5, 6, 8, 9, 12, 14, 20, 35, 36, 66, 70, 135, 520)
        ),
    ]:
        base = generate_random_words(rng, size)
        for _ in range(copies):
            edited = mutate_words(
                rng, base, rng.sample(range(size), rng.randint(0, size // 30))
            )
            texts.append(
                edited[rng.randint(0, size // 5) :]
                + generate_random_words(rng, rng.randint(0, 1))
            )
    chain = generate_random_words(rng, 600)
    passage = generate_random_words(rng, 60)
    texts += [chain[start : start + 100] for start in range(0, 500, 8)]
    texts += [
        passage + generate_random_words(rng, rng.randint(1, 60)) for _ in range(100)
    ]
    rng.shuffle(texts)
    return [
        (
            rng.choice([" ", "\t", " \n"]).join(words).upper()
            if rng.random() < 0.2
            else " ".join(words)
        )
        for words in texts
    ]


def jaccard_by_brute_force(texts, threshold_percent, size):
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}
        for words in tokenized
    ]

    def is_linked(left, right):
        intersection = len(shingles[left] & shingles[right])
        return 100 * intersection >= threshold_percent * (
            len(shingles[left]) + len(shingles[right]) - intersection
        )

    return [
        (i, len(shingles[i]), *rest)
        for i, *rest in brute_force_components(list(range(len(shingles))), is_linked)
    ]


@pytest.mark.parametrize(("percent", "size"), [(80, 5), (50, 2), (100, 3)])
def test_jaccard_links_match_brute_force(spark, percent, size):
    texts = make_near_duplicate_texts()
    clusters = cluster_by_jaccard(
        documents(spark, texts), threshold=percent / 100, shingle_words=size
    )
    assert sort_by_id(clusters) == jaccard_by_brute_force(texts, percent, size)


def test_jaccard_links_do_not_depend_on_tiles_or_broadcasts(spark, as_if_large):
    texts = make_near_duplicate_texts()
    clusters = cluster_by_jaccard(
        documents(spark, texts), tile_texts=8, tile_shingles=900
    )
    assert sort_by_id(clusters) == jaccard_by_brute_force(texts, 80, 5)


def test_components_match_brute_force_without_link_counts(spark, as_if_large):
    texts = make_near_duplicate_texts()
    clusters = cluster_by_jaccard(
        documents(spark, texts), count_links=False, tile_texts=6
    )
    assert sort_by_id(clusters) == [
        row[:3] for row in jaccard_by_brute_force(texts, 80, 5)
    ]


def test_large_near_duplicate_cluster_scales_linearly_and_includes_outliers(
    spark, monkeypatch
):
    rng = random.Random(15)
    base = generate_random_words(rng, 100)
    tail = generate_random_words(rng, 45)
    # The last text is below the similarity threshold for the main group and links only to the preceding text.
    texts = [
        " ".join(words)
        for words in [
            *(base + [f"no{n}"] for n in range(800)),
            base + tail[:20],
            base + tail,
        ]
    ]
    tile_pair_counts = []

    def find_links_spy(items, placements, tile_pairs, compare):
        tile_pair_counts.append(tile_pairs.count())
        return find_links(items, placements, tile_pairs, compare)

    monkeypatch.setattr(jaccard, "find_links", find_links_spy)
    clusters = cluster_by_jaccard(
        documents(spark, texts), count_links=False, tile_texts=16
    )
    assert [row.component_id for row in clusters.collect()] == [0] * len(texts)
    assert sum(tile_pair_counts) < 3 * len(texts) / 16


def test_high_frequency_blocks_do_not_drop_links(spark):
    texts = 3000 * ["a b c d e f g h i"] + [
        "a b c d e f g h",
        "a b c d e f g h i j",
        "a b c d e f x y z",
    ]
    clusters = sort_by_id(cluster_by_jaccard(documents(spark, texts)))
    assert {row[1:] for row in clusters[:3000]} == {(5, 0, 3001)}
    assert clusters[3000:] == [
        (3000, 4, 0, 3000),
        (3001, 6, 0, 3000),
        (3002, 5, 3002, 0),
    ]


def test_jaccard_clustering_handles_edge_cases(spark):
    long_words = generate_random_words(random.Random(10), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (5, "A\tB "),
        (6, "É"),
        (7, "é"),
        (None, "a b"),
    ]
    rows += [(8, "a b c d e f g h"), (9, "a b c d e f g h i"), (10, "a b c d e f g")]
    rows += [
        (11, " ".join(long_words)),
        (12, " ".join(long_words[30_000:])),
        (13, " ".join(long_words[:150_000])),
    ]
    docs = spark.createDataFrame(
        [(*row, 1, 2) for row in rows],
        "doc_id long, text string, component_id int, key int",
    )
    clusters = cluster_by_jaccard(docs)
    assert sort_by_id(clusters) == [
        *((blank_id, 0, blank_id, 0) for blank_id in (1, 2, 3)),
        *((duplicate_id, 1, 4, 2) for duplicate_id in (4, 4, 5)),
        *((accented_id, 1, accented_id, 0) for accented_id in (6, 7)),
        *[(8, 4, 8, 1), (9, 5, 8, 1), (10, 3, 10, 0)],
        *[(11, 199_996, 11, 1), (12, 169_996, 11, 1), (13, 149_996, 13, 0)],
        (None, 1, None, 0),
    ]
    deduplicated = deduplicate_by_cluster(docs, clusters)
    assert deduplicated.columns == docs.columns
    assert [row.doc_id for row in sort_by_id(deduplicated)] == [
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
        11,
        13,
        None,
    ]
    assert cluster_by_jaccard(docs.limit(0)).collect() == []


def make_clustered_vectors():
    """Generate vector clusters with cosine similarities on both sides of the threshold.

    Covers two labels and two dimensionalities, plus a chain of vectors along an arc.
    """
    rng = np.random.default_rng(11)
    rows = []
    for dimension, label, count in [
        (20, 0, 200),
        *((size, n % 2, 12) for size in (20, 5) for n in range(12)),
    ]:
        centre = rng.normal(size=dimension)
        rows += [
            (centre * 3 + rng.normal(size=dimension) * rng.choice([0, 0.5, 0.9]), label)
            for _ in range(count)
        ]
    rows += [
        (np.array([np.cos(angle), np.sin(angle)]), 1) for angle in np.arange(0, 6, 0.3)
    ]
    return [
        (int(vec_id), vector.tolist(), label)
        for vec_id, (vector, label) in zip(rng.permutation(len(rows)), rows)
    ]


def cosine_by_brute_force(rows, min_cosine, by_label=True):
    unit_vectors = [np.array(vector) / np.linalg.norm(vector) for _, vector, _ in rows]
    blocking_keys = [(len(vector), label * by_label) for _, vector, label in rows]

    def is_linked(left, right):
        return (
            blocking_keys[left] == blocking_keys[right]
            and unit_vectors[left] @ unit_vectors[right] >= min_cosine
        )

    clusters = brute_force_components([vec_id for vec_id, *_ in rows], is_linked)
    return [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, component_id, n_links in clusters
    ]


def test_cosine_links_match_brute_force(spark):
    rows = make_clustered_vectors()
    assert sort_by_id(
        cluster_by_cosine(spark.createDataFrame(rows, VECTOR_SCHEMA))
    ) == cosine_by_brute_force(rows, 0.93)


@pytest.mark.parametrize(
    ("min_cosine", "block_size", "label"), [(0.93, 8, "label"), (0.98, 2, None)]
)
def test_cosine_links_do_not_depend_on_the_grid(
    spark, as_if_large, min_cosine, block_size, label
):
    rows = make_clustered_vectors()
    settings = {
        "min_cosine": min_cosine,
        "block_size": block_size,
        "label_column": label,
        "tile_vectors": 20,
    }
    clusters = cluster_by_cosine(spark.createDataFrame(rows, VECTOR_SCHEMA), **settings)
    assert sort_by_id(clusters) == cosine_by_brute_force(rows, min_cosine, bool(label))


def test_cosine_clustering_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 1),
        (None, [1.0, 0.0], 0),
    ]
    rows += [
        (30, [1e300, 0.0], 0),
        (31, [1e-300, 1e-301], 0),
        (31, [1e-300, 1e-301], 0),
    ]
    vectors = spark.createDataFrame(
        [(*row, 1, 2) for row in rows], f"{VECTOR_SCHEMA}, kept int, item int"
    )
    assert sort_by_id(cluster_by_cosine(vectors)) == [
        *(
            (singleton_id, 0, singleton_id, True)
            for singleton_id in [*range(12), 20, 21, 22]
        ),
        *[(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)],
        (None, 0, None, True),
    ]
    assert cluster_by_cosine(vectors.limit(0)).collect() == []

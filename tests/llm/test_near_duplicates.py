"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from stocktide.errors import InvalidArgumentError
from stocktide.llm.chosen_path import ChosenPathSearch, signature
from stocktide.llm.components import connected_components, label_components
from stocktide.llm.near_duplicates import NearDuplicates
from stocktide.llm.queries import near_duplicate_groups, read_documents
from stocktide.workspace import materialize
from tests.llm.support import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_rows_equal, collect_in_order, rows


def get_shingles(text):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_duplicates(docs):
    shingle_sets = [get_shingles(text) for _, text in docs]
    groups = [{index} for index in range(len(docs))]
    for left, right in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if (
            overlap
            and 100 * overlap
            >= 75 * (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
            and right not in groups[left]
        ):
            merged = groups[left] | groups[right]
            for member in merged:
                groups[member] = merged
    min_ids = [
        min({docs[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(docs, shingle_sets, min_ids)
    ]


def make_word_range(prefix, start, end):
    """Build a text of distinct words, so the overlap between two ranges is known exactly."""
    return " ".join(f"{prefix}w{index}" for index in range(start, end))


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"e{rng.random()}"
    return " ".join(words)


def test_corpus_groups_match_brute_force(spark, corpus_dir):
    docs = collect_in_order(read_documents(spark, corpus_dir), "doc_id", "text")
    assert_rows_equal(
        collect_in_order(near_duplicate_groups(spark, corpus_dir)),
        brute_force_near_duplicates(docs),
    )


def test_pairs_at_and_just_below_similarity_threshold(spark):
    lengths = [(104, 79), (104, 78), (8, 7), (7, 6)]
    texts = [
        make_word_range(f"p{pair}", 0, length)
        for pair in range(400)
        for length in lengths[pair % 4]
    ]
    docs = list(enumerate([*texts, "A b  C", "a B\nc", "a b c d", "É", "é"]))
    expected = brute_force_near_duplicates(docs)
    assert sum(not is_canonical for *_, is_canonical in expected) == 201
    assert_rows_equal(
        collect_in_order(
            NearDuplicates().find(documents(spark, docs), carry=["doc_id"])
        ),
        expected,
    )


def test_large_groups_chains_and_shared_passages_with_tiny_nodes_and_tiles(spark):
    rng = random.Random(1)
    base_text = make_word_range("base", 0, 120)
    texts = [
        *(apply_random_edits(base_text, rng.randrange(7), rng) for _ in range(300)),
        *(make_word_range("chain", 10 * i, 10 * i + 84) for i in range(40)),
        *(
            f"{make_word_range('passage', 0, 50)} {make_word_range(f'own{n}', 0, 5 + n)}"
            for n in range(100)
        ),
    ]
    docs = list(zip(rng.sample(range(10_000), len(texts)), texts))
    detector = NearDuplicates(ChosenPathSearch(small_node=12), block_texts=25)
    assert_rows_equal(
        collect_in_order(detector.find(documents(spark, docs), carry=["doc_id"])),
        brute_force_near_duplicates(docs),
    )


@pytest.mark.parametrize("with_bare_passage", [False, True])
def test_long_shared_passage_does_not_trigger_all_pairs_comparison(
    spark, monkeypatch, with_bare_passage
):
    """Pairwise similarity is about 2/3, except for some near-duplicates. The passage on its own matches most texts."""
    passage = make_word_range("passage", 0, 84)
    tile_row_counts = []
    original_links = NearDuplicates._links
    texts = [
        f"{passage} {make_word_range(f'own{n}', 0, 18 + n % 12)}" for n in range(400)
    ]
    texts += [f"{text} more" for text in texts[:100]] + [passage] * with_bare_passage

    def links_spy(detector, tiles_df, candidates_df):
        tile_row_counts.append(tiles_df.count())
        return original_links(detector, tiles_df, candidates_df)

    monkeypatch.setattr(NearDuplicates, "_links", links_spy)
    docs = list(enumerate(texts))
    detector = NearDuplicates(ChosenPathSearch(small_node=12), block_texts=25)
    assert_rows_equal(
        collect_in_order(detector.find(documents(spark, docs), carry=["doc_id"])),
        brute_force_near_duplicates(docs),
    )
    pivot_pass_rows, *later_pass_rows = tile_row_counts
    assert sum(later_pass_rows) <= pivot_pass_rows * with_bare_passage


def test_shared_line_does_not_cluster_unrelated_texts(spark):
    texts = [
        f"{make_word_range(f'line{n % 3}', 0, 24)} {make_word_range(f'own{n}', 0, 80)}"
        for n in range(1800)
    ]
    signatures_df = documents(spark, enumerate(texts)).select(
        "doc_id", signature("text", 5).alias("signature")
    )
    flattened_df = materialize(
        signatures_df.selectExpr("doc_id AS id", "signature.*"), "signatures"
    )
    assert ChosenPathSearch(small_node=50).circles(flattened_df).count() == 0


def test_shared_shingle_counts_are_exact_without_exploding_per_component(
    spark, monkeypatch
):
    """Two components exceed the tile size, 50 are pairs and 180 are singletons. Some texts are in two candidate clusters."""
    roots = [n % 2 if n < 120 else n - n % 2 if n < 220 else n for n in range(400)]
    passage = make_word_range("passage", 0, 204)
    captured_dfs = []
    texts = [
        f"{passage} {make_word_range(f'few{n % 170}', 0, 6)} own{n}" for n in range(400)
    ]
    member_rows = [
        (cluster_id, n, root, 1.0)
        for n, root in enumerate(roots)
        for cluster_id in {n % 2, n % 3}
    ]
    members_df = spark.createDataFrame(
        member_rows, "circle long, id long, root long, seats double"
    )
    candidates_df = spark.createDataFrame(enumerate(texts), "id long, text string")
    original_map_in_arrow = type(members_df).mapInArrow

    def map_in_arrow_spy(df, *args):
        captured_dfs.append(original_map_in_arrow(df, *args))
        return captured_dfs[-1]

    monkeypatch.setattr(type(members_df), "mapInArrow", map_in_arrow_spy)
    component_shingles = {
        (root, shingle)
        for root, text in zip(roots, texts)
        for shingle in get_shingles(text)
    }
    components_per_shingle = Counter(shingle for _, shingle in component_shingles)
    expected = Counter(
        root
        for root, shingle in component_shingles
        if components_per_shingle[shingle] > 1
    )
    assert rows(
        NearDuplicates(block_texts=25)._shared_shingles(members_df, candidates_df)
    ) == sorted(expected.items())
    assert sum(df.count() for df in captured_dfs) < len(component_shingles) / 5


def test_drop_keeps_one_row_per_group(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (9002, "")])
    )
    deduplicated_df = NearDuplicates().drop(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [
        -(2**63),
        9001,
        9002,
        9003,
        9004,
        9005,
        9006,
        9007,
        9007,
        None,
        None,
    ]
    assert rows(deduplicated_df, "doc_id", "key") == [
        (doc_id, "key") for doc_id in expected_ids
    ]


def test_tree_count_increases_with_recall_and_depth():
    assert (
        ChosenPathSearch(recall=0.9).trees(6)
        < ChosenPathSearch().trees(6)
        < ChosenPathSearch().trees(ChosenPathSearch().depth(10**10))
    )
    assert ChosenPathSearch(threshold=1).trees(6) == 1
    with pytest.raises(InvalidArgumentError):
        ChosenPathSearch(recall=1)


def test_connected_components_of_long_path_and_random_graph(spark):
    rng = np.random.default_rng(1)
    path = rng.permutation(300)
    left, right = np.hstack([[path[:-1], path[1:]], rng.integers(300, 900, (2, 350))])
    labels = label_components(900, left, right)
    assert (
        not labels[:300].any()
        and (labels[left] == labels[right]).all()
        and len(set(labels)) > 250
    )
    edges_df = spark.createDataFrame(
        zip(left.tolist(), right.tolist()), "id long, root long"
    )
    assert rows(connected_components(edges_df)) == [
        (node, root) for node, root in enumerate(labels) if node != root
    ]

"""Tests that phrase parsing is shift-invariant and that fingerprints measure text similarity."""

from itertools import islice

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stocktide.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    iter_phrase_levels,
    phrase_hashes,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_random_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import collect_in_order


def get_phrase_ids(texts, level):
    phrase_ids, offsets = next(islice(iter_phrase_levels(pa.array(texts)), level, None))
    return [part.tolist() for part in np.split(phrase_ids, offsets[1:])]


def reference_first_level_phrases(text):
    """Split a text into phrases by per-symbol deterministic coin tossing. Assumes no runs of repeated symbols."""
    labels = get_phrase_ids([text], 0)[0]
    for _ in range(4):
        differences = [1, *(left ^ right for left, right in zip(labels, labels[1:]))]
        bits = [
            (difference & -difference).bit_length() - 1 for difference in differences
        ]
        labels = [2 * bit + (label >> bit & 1) for label, bit in zip(labels, bits)]
    assert max(labels) < 6 and all(
        left != right for left, right in zip(labels, labels[1:])
    )
    boundaries = [
        0,
        *(
            i
            for i in range(1, len(text) - 1)
            if labels[i - 1] < labels[i] > labels[i + 1]
        ),
        len(text),
    ]
    return [text[start:end] for start, end in zip(boundaries, boundaries[1:])]


def test_phrase_ids_match_reference_coin_tossing():
    text = generate_random_text(500, 1)
    phrases, (phrase_ids,) = reference_first_level_phrases(text), get_phrase_ids(
        [text], 1
    )
    assert len(phrases) == len(phrase_ids)
    assert (
        len(set(zip(phrases, phrase_ids))) == len(set(phrases)) == len(set(phrase_ids))
    )


@settings(deadline=None)
@given(st.text(max_size=40), st.text(max_size=40), st.integers(1, 4))
def test_interior_phrases_are_shift_invariant(prefix, suffix, level):
    passage = (
        generate_random_text(800, 2)
        + "=" * 50
        + "ab" * 40
        + generate_random_text(300, 3)
    )
    standalone, embedded = (
        " ".join(map(str, ids))
        for ids in get_phrase_ids([passage, prefix + passage + suffix], level)
    )
    interior_ids = standalone.split()[6:-4]
    assert len(interior_ids) > 30 and " ".join(interior_ids) in embedded


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=60), min_size=1, max_size=6))
def test_root_ids_are_batch_independent_and_unique_per_text(texts):
    roots = get_phrase_ids(texts, 12)
    assert roots == [get_phrase_ids([text], 12)[0] for text in texts]
    assert len({root for (root,) in roots}) == len(set(texts))


def test_fingerprints_are_equal_iff_texts_are_equal(spark, data_root):
    sample = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_table(data_root, "documents")
    ]
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (1, "x" * 200_001), *sample])
    )
    pairs = {
        (text or "", bytes(fp))
        for text, fp in docs.select("text", fingerprint("text")).collect()
    }
    assert len(pairs) == len(dict(pairs)) == len({fp for _, fp in pairs})
    assert docs.limit(0).select(fingerprint("text")).collect() == []


def test_similarity_reflects_content_overlap(spark):
    text = generate_random_text(900, 4)
    other = generate_random_text(900, 5, "zu vi ob qe yx".split())
    third = len(text) // 3
    variants = [
        text,
        "Q" + text,
        text[third:] + text[:third],
        text[:-third] + other[:third],
        other,
        None,
    ]
    base_fp = fingerprint(lit(text))
    similarities = documents(spark, enumerate(variants)).select(
        fingerprint_similarity(base_fp, fingerprint("text")).alias("near")
    )
    (same,), (shifted,), (rotated,), (edited,), (unrelated,), (empty,) = (
        collect_in_order(similarities)
    )
    assert (
        same == 1
        and min(shifted, rotated) > 0.85
        and 0.3 < edited < 0.7
        and unrelated == empty == 0
    )
    assert (
        similarities.select(
            fingerprint_similarity(base_fp, lit(None).cast("binary"))
        ).first()[0]
        is None
    )


def test_phrase_hashes_detect_shared_passage(spark):
    passage = generate_random_text(200, 6)
    texts = [
        f"{generate_random_text(99, 7)} {passage}",
        f"{passage} {generate_random_text(50, 8)}",
        generate_random_text(300, 9),
        None,
    ]
    hashes_df = documents(spark, enumerate(texts)).select(
        phrase_hashes("text", 4).alias("names")
    )
    first, second, third, empty = (
        set(hashes) for (hashes,) in collect_in_order(hashes_df)
    )
    assert first & second and not first & third and len(empty) == 1

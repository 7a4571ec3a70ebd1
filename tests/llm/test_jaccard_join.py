"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shredline.llm.components import connected_components
from shredline.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from shredline.llm.parity_sketches import SizeBands, compact_sketches, hamming_distances
from shredline.llm.shingles import PackedSets, shingle_sets
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    assign_random_ids,
    random_text,
)


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(sets, threshold):
    pairs = ((a, b) for a, b in combinations(sorted(sets), 2) if sets[a] and sets[b])
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    scored = (
        (a, b, Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap))
        for a, b, overlap in overlaps
        if overlap
    )
    return [
        (a, b, float(jaccard))
        for a, b, jaccard in scored
        if jaccard >= Fraction(str(threshold))
    ]


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b, *_ in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.fixture(scope="module")
def rows():
    """Build near-threshold variants of many lengths, a transitive chain, a large cluster and texts sharing a passage."""
    rng = random.Random(7)
    texts = EDGE_CASE_TEXTS * 2
    for length in (5, 8, 9, 13, 20, 33, 54, 104, 300, 1500):
        base = random_text(rng, length)
        texts += [
            base,
            base.upper(),
            *(
                apply_random_edits(rng, base, rng.randint(1, 1 + length // 30))
                for _ in range(6)
            ),
        ]
        texts += [
            f"{base} {random_text(rng, (length - 4) // 4 + extra_words)}"
            for extra_words in (0, 1)
        ]
    chain_words = random_text(rng, 500).split()
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 390, 10)]
    frequent_text = random_text(rng, 120)
    shared_passage = random_text(rng, 60)
    texts += [frequent_text] * 30 + [
        apply_random_edits(rng, frequent_text, rng.randint(1, 5)) for _ in range(150)
    ]
    texts += [
        f"{shared_passage} {random_text(rng, rng.randint(4, 60))}" for _ in range(80)
    ]
    return assign_random_ids(texts)


def test_near_duplicate_groups_match_brute_force(spark, rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    component_ids = reference_connected_components(
        sets, brute_force_similar_pairs(sets, 0.8)
    )
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, [*rows, *rows[::7], (None, rows[-1][1])]),
        cell_documents=16,
    )
    assert_rows(
        groups_df,
        [(doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets],
    )


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (2, 0.55)])
def test_finds_each_similar_pair_exactly_once(spark, rows, width, threshold):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    min_id_by_set = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(sets.items(), reverse=True)
        if shingle_set
    }
    class_ids = {
        doc_id: min_id_by_set.get(shingle_set, doc_id)
        for doc_id, shingle_set in sets.items()
    }
    edges = brute_force_similar_pairs(sets, threshold)
    degrees = Counter(node for a, b, _ in edges for node in (a, b))
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, rows), width, threshold, cell_documents=16
    )
    assert_rows(
        pairs_df,
        [
            (a, b, jaccard)
            for a, b, jaccard in edges
            if (class_ids[a], class_ids[b]) == (a, b)
        ],
    )
    assert_rows(
        members_df,
        [
            (doc_id, len(sets[doc_id]), class_ids[doc_id], degrees[doc_id])
            for doc_id in sets
        ],
    )


def test_drop_near_duplicates_keeps_min_id_and_all_empty_texts(spark):
    text = random_text(random.Random(0), 60)
    df = make_documents_df(
        spark,
        [
            (3, text),
            (2, f"{text} more"),
            (2, f"{text} more"),
            (4, ""),
            (5, None),
            (None, text),
        ],
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert_rows(deduped_df.select("doc_id"), [(2,), (4,), (5,), (None,)])


@given(
    st.lists(
        st.none()
        | st.text("aAbé\x00 \n\x0b\x1c\xa0", max_size=60)
        | st.text("ab", max_size=40),
        min_size=1,
    )
)
@settings(deadline=None)
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts):
    hashed_sets = shingle_sets(pa.array(["skipped", *texts], pa.string())[1:], 3)
    reference_sets = [shingles(text, 3) for text in texts]
    assert hashed_sets.sizes.tolist() == list(map(len, reference_sets))
    assert len(set(hashed_sets.members.tolist())) == len(
        frozenset().union(*reference_sets)
    )


@given(
    st.integers(1, 400),
    st.floats(0, 1),
    st.sampled_from([0.5, 0.8, 0.95, 1]),
    st.integers(0, 10**6),
)
@settings(deadline=None, max_examples=500)
def test_sets_at_threshold_pass_signature_and_hamming_filters(
    overlap, split_ratio, threshold, seed
):
    bands = SizeBands(threshold)
    num_differing = overlap * bands.of // bands.shared - overlap
    members = np.random.default_rng(seed).integers(
        0, 2**64, overlap + num_differing, np.uint64
    )
    left = members[: overlap + int(split_ratio * num_differing)]
    right = members[int(split_ratio * num_differing) :]
    sets = PackedSets(
        np.concatenate([np.sort(left), np.sort(right)]),
        np.array([len(left), len(right)]),
    )

    def has_shared_signature(signatures):
        per_set = zip(
            np.split(signatures.values, signatures.counts[:1]), signatures.spare
        )
        return (
            len(
                np.intersect1d(
                    *(np.sort(values)[num_spare:] for values, num_spare in per_set)
                )
            )
            > 0
        )

    assert has_shared_signature(bands.signatures(sets, 0)) or has_shared_signature(
        bands.signatures(sets, 1)
    )
    sketches = compact_sketches(sets)
    assert hamming_distances(sketches[0], sketches[1:]) <= num_differing


def test_connected_components_handles_long_path_star_and_self_loop(
    spark, scratch, interpreted
):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7000, 7000),
        (100, 999),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), scratch
    )
    assert_rows(
        components_df,
        [
            *((node, 0) for node in range(1, 60)),
            *((node, 100) for node in [*range(101, 400), 999]),
        ],
    )

"""Tests SimHash fingerprints, bit-sliced comparison and grouping against brute-force references."""

import itertools
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from ridelake.llm.bit_slices import find_near_pairs
from ridelake.llm.queries import near_duplicate_groups
from ridelake.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_edges,
    simhash_groups,
)
from tests import brute_force
from tests.llm.corpus import documents, make_documents_df, generate_text
from tests.support import values

ALL_BITS = 2**64 - 1


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints: dict[int, int], radius: int = 3) -> dict[int, int]:
    pairs = itertools.combinations_with_replacement(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= radius
    ]
    return brute_force.components(edges)


def generate_similar_fingerprints(rng: random.Random, count: int) -> np.ndarray:
    """Generate distinct fingerprints by flipping a few (sometimes many) bits of earlier ones."""
    fingerprints = [0, ALL_BITS]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(64), rng.choice([1, 2, 3, 4, 5, 30]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.array(list(dict.fromkeys(fingerprints)), np.uint64)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t",
        "One",
        "two\x0bWords",
        "a b c d",
        "É\xa0é İ \x1c x y",
        "a b c " * 40_000,
    ],
    ids=range(7),
)
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text.encode()) & ALL_BITS == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 64])
def test_find_near_pairs_returns_exactly_pairs_within_hamming_radius(radius):
    fingerprints = generate_similar_fingerprints(random.Random(radius), 400)[
        :330
    ].repeat([2] + [1] * 329)
    group_ends = np.repeat([2, 3, 64, 129, 331], [2, 1, 61, 65, 202])
    actual = [
        pair
        for batch in find_near_pairs(fingerprints, group_ends, radius)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == [
        (i, j)
        for i in range(len(fingerprints))
        for j in range(i + 1, group_ends[i])
        if int(fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(),
        SimHashSettings(tile_rows=6),
        SimHashSettings(radius=4, key_bands=1),
    ],
    ids=["default", "crowded buckets", "wider"],
)
def test_edges_yield_same_connected_components_as_brute_force(
    spark, settings, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 97})
    fingerprints = (
        generate_similar_fingerprints(random.Random(1), 500).view(np.int64).tolist()
    )
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = values(find_near_duplicate_edges(df, settings)) + list(
        zip(fingerprints, fingerprints)
    )
    assert brute_force.components(edges) == brute_force_groups(
        dict(zip(fingerprints, fingerprints)), settings.radius
    )


def test_groups_exact_and_near_duplicates_in_skewed_corpus(spark, either_join):
    rng = random.Random(2)
    original = generate_text(rng, 300)
    texts = [original] * 60 + [
        f"{original} {generate_text(rng, n % 12)}" for n in range(60)
    ]
    texts += [None, "", " ", *(generate_text(rng, 20) for _ in range(60))]
    rng.shuffle(texts)
    groups = values(simhash_groups(documents(spark, texts)), "doc_id", "component_id")
    assert dict(groups) == brute_force_groups(
        dict(enumerate(map(plain_fingerprint, texts)))
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    expected_rows = [
        (1, "a b c"),
        (2, None),
        (4, "repeated row"),
        (9, "shares an id"),
        (None, "no id"),
    ]
    duplicate_rows = [
        (9, "A  b\nc"),
        (None, "a b c"),
        (3, ""),
        (4, "repeated row"),
        (None, "no id"),
    ]
    docs = make_documents_df(spark, duplicate_rows + expected_rows)
    result = drop_near_duplicates(docs)
    assert (result.columns, values(result, "doc_id", "text")) == (
        docs.columns,
        expected_rows,
    )


def test_empty_input_has_no_groups(spark):
    assert values(simhash_groups(documents(spark, []))) == []


def test_query_matches_brute_force_groups_on_sample(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    fingerprints = dict(zip(docs["doc_id"], map(plain_fingerprint, docs["text"])))
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_groups(fingerprints).items()
    )
    assert values(near_duplicate_groups(spark, sample)) == expected

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from sheetmill.llm import queries
from sheetmill.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    fingerprint,
    group_fingerprints,
    cluster_by_simhash,
)
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints, max_distance=3):
    ids = np.array(list(fingerprints))
    hashes = np.array(list(fingerprints.values()), np.uint64)
    neighbours = (
        ids[np.bitwise_count(hashes ^ value) <= max_distance] for value in hashes
    )
    return reference_connected_components(
        fingerprints, [(a, b) for a, matches in zip(ids, neighbours) for b in matches]
    )


def test_query_matches_brute_force(spark, large_dir):
    texts = read_column_by_id(large_dir, "documents", "text")
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    groups = reference_groups(fingerprints)
    assert (
        len(set(groups.values())) < len(set(fingerprints.values())) < len(fingerprints)
    )
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    )
    assert (
        sorted(map(tuple, queries.simhash_duplicates(spark, large_dir).collect()))
        == expected
    )


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "two shingles tie here"]
    rows = documents(spark, texts).select("doc_id", fingerprint("text")).collect()
    assert [value % 2**64 for _, value in sorted(rows)] == list(
        map(plain_fingerprint, texts)
    )


def test_any_three_bit_flips_preserve_a_blocking_key():
    masks = np.array(block_masks(3, 3)).view(np.uint64)
    flips = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)],
        np.uint64,
    )
    assert ((flips[:, None] & masks) == 0).any(axis=1).all()


@pytest.mark.parametrize(
    "max_distance, key_blocks, tile_size", [(3, 3, 16), (5, 1, 512)]
)
def test_skewed_blocks_and_chains_match_brute_force(
    spark, max_distance, key_blocks, tile_size
):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 7))
        for n in range(400)
    ]
    for step in range(60):
        flipped_bits = rng.sample(range(64), max_distance + (step % 20 == 19))
        chain.append(chain[-1] ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = dict(zip(rng.sample(range(-500, 500), 461), cluster + chain))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id bigint, fingerprint bigint"
    )
    groups_df = group_fingerprints(fingerprints_df, max_distance, key_blocks, tile_size)
    actual = dict(groups_df.select("doc_id", "component_id").collect())
    assert actual == reference_groups(fingerprints, max_distance)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(1, 3000, 50_000)
    texts = [
        text + " tail",
        text.upper(),
        text.upper(),
        generate_text(2, 300),
        None,
        " ",
        "no id",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [7, 3, 3, 5, 9, 8, None])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row["doc_id"] for row in deduped_df.collect()) == [3, 5, 8]


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_simhash(documents(spark, [])).isEmpty()

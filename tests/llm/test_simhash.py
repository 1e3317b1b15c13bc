import random

import numpy as np
import pytest
import xxhash

from halfstar.llm.components import connected_components
from halfstar.llm.simhash import SimHash
from halfstar.sources.tables import create_small_df
from tests.llm.made_up import make_edge_case_rows, documents, sort_rows, prose


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {
        node: min(component)
        for node, component in components.items()
        if len(component) > 1
    }


def brute_force_clusters(fingerprints, max_distance=3):
    pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, pairs)


@pytest.fixture(scope="module")
def corpus():
    """Return (doc_id, text, fingerprint, group) rows covering exact duplicates, near-duplicates and unique texts."""
    words = prose(1, 600).split()
    texts = [prose(2, 50)] * 40 + [prose(seed, 60) for seed in range(3, 40)]
    for i in range(0, 600, 10):
        words[i] = "Edited"
        texts.append(" ".join(words))
    rows = [
        (doc_id, text, compute_reference_fingerprint(text))
        for doc_id, text in make_edge_case_rows(texts)
    ]
    roots = brute_force_clusters({fingerprint for _, _, fingerprint in rows})
    assert len(roots) > 20
    return [(*row, roots.get(row[2], row[2])) for row in rows]


def test_groups_match_brute_force(either_spark, corpus):
    def get_min_doc_id(group):
        return min(
            (row[0] for row in corpus if row[3] == group and row[0] is not None),
            default=None,
        )

    actual = (
        SimHash().groups(documents(either_spark, [row[:2] for row in corpus])).collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, fingerprint, get_min_doc_id(group))
        for doc_id, _, fingerprint, group in corpus
    )


def test_filter_keeps_one_unchanged_row_per_group(either_spark, corpus):
    first_row_by_group = {}
    for doc_id, text, _, group in corpus:
        first_row_by_group.setdefault(group, (doc_id, text))
    deduplicated_df = SimHash().filter(
        documents(either_spark, [row[:2] for row in corpus])
    )
    expected_df = documents(either_spark, list(first_row_by_group.values()))
    assert (deduplicated_df.columns, sort_rows(deduplicated_df.collect())) == (
        expected_df.columns,
        sort_rows(expected_df.collect()),
    )


@pytest.mark.parametrize(("distance", "segments"), [(3, 2), (3, 4), (5, 3), (0, 2)])
def test_link_matches_brute_force_with_skewed_buckets(
    spark, monkeypatch, distance, segments
):
    monkeypatch.setattr("halfstar.llm.simhash.TILE_SIZE", 4)
    rng, fingerprints = random.Random(distance), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(12))]:
        flippable_bits = rng.sample(
            rng.choice([range(64), range(32), range(32, 64)]), 16
        )
        bit_flips = (rng.sample(flippable_bits, rng.randint(2, 7)) for _ in range(40))
        fingerprints.update(
            to_signed_int64(centre ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        )
    fingerprints_df = create_small_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint BIGINT"
    )
    actual = (
        SimHash(max_distance=distance, segments=segments)
        .link(fingerprints_df)
        .collect()
    )
    assert dict(actual) == brute_force_clusters(fingerprints, distance)


def test_link_matches_brute_force_when_bucket_spans_tasks_and_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    rng = random.Random(7)
    fingerprints = {
        to_signed_int64(sum(1 << bit for bit in rng.sample(range(32, 64), 4)) | 12345)
        for _ in range(600)
    }
    fingerprints_df = create_small_df(
        session, [(fingerprint,) for fingerprint in fingerprints], "fingerprint BIGINT"
    )
    expected = brute_force_clusters(fingerprints)
    assert len(set(expected.values())) > 10
    assert dict(SimHash().link(fingerprints_df).collect()) == expected


def test_connected_components_handles_chains_and_stars_spanning_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr("halfstar.llm.components.LINKS_PER_TASK", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    rng = random.Random(3)
    chain = rng.sample(range(-300, 300), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1400)),
        (5000, 5000),
        (7, 8),
        (8, 7),
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)
    ]
    rng.shuffle(edges)
    graph_df = create_small_df(
        session, [(a, [b]) for a, b in edges], "node BIGINT, neighbours ARRAY<BIGINT>"
    )
    assert dict(connected_components(graph_df).collect()) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_handles_empty_input_and_rejects_invalid_segments(spark):
    assert SimHash().groups(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="segments"):
        SimHash(segments=1)

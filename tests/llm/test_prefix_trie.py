"""Test the prefix trie and its spilling queue against in-memory references, using synthetic conversations."""

import hashlib
import heapq
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from halfstar.llm import queries, spilling_queue
from halfstar.llm.prefix_trie import build_prefix_trie
from halfstar.llm.spilling_queue import SpillingQueue
from halfstar.sources.tables import create_small_df
from tests.llm.made_up import LONG_TEXT, sort_rows

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_bytes ends_sha256".split()
CONFLICTING_COLUMNS = "node parent depth shard count content size".split()


def build_reference_trie(conversations):
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    totals = {}
    for conv_id, turns in sorted(conversations.items()):
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        saved_bytes = (
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode()) if node else 0
        )
        subtotals = [totals[child] for child in children[node]]
        totals[node] = (
            len(subtotals),
            sum(child[1] for child in subtotals) or 1,
            saved_bytes + sum(child[2] for child in subtotals),
        )
        children[node[:-1]].append(node)
    rows = []
    for node, ids in ids_by_prefix.items():
        ending_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        rows.append(
            (
                ids[0],
                len(node),
                parent_id,
                len(ids),
                *totals[node],
                hashlib.sha256(ending_ids.encode()).hexdigest(),
            )
        )
    return sort_rows(rows)


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    df = create_small_df(spark, random.Random(0).sample(rows, len(rows)), SCHEMA)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_nodes(trie):
    return sort_rows(trie.with_ending_digests().select(COLUMNS).collect())


def make_edge_case_conversations():
    rng = random.Random(1)
    turns = [
        ("user", "hi"),
        ("user", "é🎬"),
        ("use", "rhi"),
        (None, "hi"),
        ("", "hi"),
        ("user", None),
        ("user", ""),
    ]
    randomised = {
        rng.getrandbits(64) - 2**63: rng.choices(turns, k=rng.randint(0, 6))
        for _ in range(300)
    }
    duplicates = dict.fromkeys(
        range(-70_000, 130_000, 1000), [("system", "Be brief."), ("user", "hi")]
    )
    shared_prefix = {
        conv_id: [("system", "Be brief."), ("user", str(conv_id % 40))]
        for conv_id in range(1, 100)
    }
    long_texts = {
        101: [("user", LONG_TEXT)],
        102: [("user", LONG_TEXT)],
        103: [("user", f"{LONG_TEXT}.")],
    }
    return (
        randomised
        | duplicates
        | shared_prefix
        | long_texts
        | {104: turns * 60, 105: turns * 50 + turns[::-1]}
    )


@pytest.mark.parametrize(
    ("session", "settings"),
    [
        ("spark", {}),
        ("spark", {"shard_turns": 1, "queue_items": 2}),
        ("spark", {"shard_turns": 400, "queue_items": 7, "band_turns": 50}),
        ("spark_at_scale", {"shard_turns": 12, "queue_items": 3, "band_turns": 2}),
    ],
)
def test_trie_matches_reference_across_shard_queue_and_band_sizes(
    request, session, settings
):
    spark = request.getfixturevalue(session)
    conversations = make_edge_case_conversations()
    ids_df = create_small_df(
        spark, [(conv_id,) for conv_id in conversations], "conv_id BIGINT"
    )
    trie = build_prefix_trie(make_turns_df(spark, conversations), ids_df, **settings)
    assert collect_nodes(trie) == build_reference_trie(conversations)


def test_null_tied_and_duplicate_turns_are_ordered_deterministically(spark):
    rows = [
        (1, 5, "u", "a"),
        (1, 5, "u", "bb"),
        (1, None, "u", "first"),
        (1, 6, "u", "end"),
        (1, 6, "u", "end"),
    ]
    rows += [(2, *row[1:]) for row in rows[::-1]] + [
        (3, -9, "u", "first"),
        (None, 0, "u", "stray"),
    ]
    trie = build_prefix_trie(create_small_df(spark, rows, SCHEMA))
    assert [
        tuple(node)
        for node in trie.nodes.sort("depth").select("depth", "n_convs").collect()
    ] == [
        *[(0, 3), (1, 3)],
        *[(depth, 2) for depth in range(2, 6)],
    ]


def test_empty_input_produces_no_nodes(spark):
    assert collect_nodes(build_prefix_trie(create_small_df(spark, [], SCHEMA))) == []


def test_conversation_trie_query_matches_reference(spark, medium_data):
    conversations = defaultdict(list)
    for row in (
        pq.read_table(f"{medium_data}/conversations.parquet")
        .sort_by("turn")
        .to_pylist()
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert sort_rows(
        queries.conversation_trie(spark, medium_data).collect()
    ) == build_reference_trie(conversations)


def test_spilling_queue_matches_heap_order_merges_runs_and_cleans_up(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(spilling_queue, "ITEMS_PER_BLOCK", 3)
    monkeypatch.setattr(spilling_queue, "MAX_OPEN_RUNS", 6)
    rng, heap = random.Random(2), []
    with SpillingQueue(str(tmp_path), capacity=10) as queue:
        for _ in range(3000):
            item = (rng.randrange(500), rng.randrange(3))
            heapq.heappush(heap, item)
            queue.push(item)
            if rng.random() < 0.2:
                min_key = heap[0][0]
                expected = [
                    heapq.heappop(heap)
                    for _ in range(sum(item[0] == min_key for item in heap))
                ]
                assert (list(queue.pop_all(-1)), list(queue.pop_all(min_key))) == (
                    [],
                    expected,
                )
        assert queue.n_spills > 100
        assert 0 < len(list(tmp_path.iterdir())) < 6
    assert not list(tmp_path.iterdir())

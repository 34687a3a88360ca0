"""Shards stay whole and gapless through changes, and as few bytes move as a linear bound allows."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from geocount.llm import shard_files
from geocount.llm.cheapest_flow import cheapest_transfers
from geocount.plans.versioned import read_latest


def test_flow_moves_the_surplus_only():
    flow = cheapest_transfers([10, 4, 1], [5, 5, 3, 2])
    assert flow.sum(axis=0).tolist() == [5, 5, 3, 2] and flow.sum(axis=1).tolist() == [10, 4, 1]
    assert [flow[i, i] for i in range(3)] == [5, 4, 1]
    with pytest.raises(ValueError):
        cheapest_transfers([1], [2])


def test_flow_is_cheapest_for_any_costs():
    rng = np.random.default_rng(5)
    for _ in range(30):
        costs = rng.integers(0, 9, (4, 4))
        flow = cheapest_transfers([1] * 4, [1] * 4, costs)
        best = min(sum(costs[i, p] for i, p in enumerate(order)) for order in itertools.permutations(range(4)))
        assert (flow * costs).sum() == best


def _check(spark, path, rows, shards):
    found = shard_files.read_shards(spark, path).select("shard", "slot", "size", "row.*").collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.text or "", r.slot_of_user) for r in found) == sorted(
        (i is not None, i or 0, t or "", u) for i, t, u in rows
    )
    slots: dict = {s: [] for s in range(shards)}
    sizes = dict.fromkeys(range(shards), 0)
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


def test_shards_stay_even_when_their_number_changes(spark, scratch_dir):
    rng = np.random.default_rng(6)
    rows = [(i, "x" * int(rng.integers(0, 300)), "own") for i in range(3000)]
    rows += [(None, "without an id", "own")] * 200 + [(1, None, "own"), (2, "", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot_of_user string")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    path, total = f"{scratch_dir}/shards", sum(len(t or "") + 1 for _, t, _ in rows)
    shard_files.write_shards(docs, size, path, 6)
    before = _check(spark, path, rows, 6)
    for shards in (6, 9, 4):
        rewritten = shard_files.reshard(spark, path, shards)
        sizes = _check(spark, path, rows, shards)
        assert max(sizes.values()) - min(sizes.values()) <= 0.02 * total / shards  # a row or so at each cut
        if shards == 6:
            surplus = sum(max(0, b - total // 6) for b in before.values())
            assert surplus < rewritten < total / 2  # files that don't give anything away stay
    assert shard_files.reshard(spark, path, 4) < total / 2
    assert read_latest(spark, f"{path}/files").select("change").distinct().count() > 1


def test_a_row_larger_than_a_share_keeps_its_shard(spark, scratch_dir):
    assert shard_files.even_capacities(100, [70, 0, 3]) == [70, 15, 15]
    rows = [(i, "x" * (5000 if i == 7 else 10), "own") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot_of_user string")
    shard_files.write_shards(docs, F.octet_length("text"), f"{scratch_dir}/large", 4)
    shard_files.reshard(spark, f"{scratch_dir}/large", 4)
    sizes = sorted(_check(spark, f"{scratch_dir}/large", rows, 4).values())
    assert sizes[3] <= 5010 and sizes[2] - sizes[0] <= 20


def test_no_rows_give_an_empty_dataset(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    shard_files.write_shards(docs, F.octet_length("text"), f"{scratch_dir}/none", 4)
    assert shard_files.reshard(spark, f"{scratch_dir}/none", 4) == 0
    assert shard_files.read_shards(spark, f"{scratch_dir}/none").count() == 0

"""Shuffled shards keep every record, are even and stand in random order. All records are made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from envpanel.llm import external_shuffle

ROWS = [(i if i % 50 else None, None if i % 7 == 0 else "text " * (i % 9), 5, i % 3) for i in range(1003)] + [(1, "x" * 100_000, 5, 0)] * 4


@pytest.mark.parametrize("bucket_bytes", [1 << 24, 2000])
def test_shards_hold_all_records_once(spark, scratch, bucket_bytes):
    records = spark.createDataFrame(ROWS, "doc_id long, text string, slot int, n int").repartition(4)
    found = external_shuffle.write_shards(records, f"{scratch}/a", 6, seed=3, bucket_bytes=bucket_bytes).collect()
    assert Counter((r.doc_id, r.text, r.n) for r in found) == Counter((r[0], r[1], r[3]) for r in ROWS)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(6))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_order_follows_the_seed_and_not_the_ids(spark, scratch):
    records = spark.range(4000).selectExpr("id as doc_id", "cast(id as string) as text")
    order = {}
    for name, seed, parts in (("a", 1, 3), ("b", 1, 7), ("c", 2, 3)):
        rows = external_shuffle.write_shards(records.repartition(parts), f"{scratch}/{name}", 4, seed, bucket_bytes=50_000).collect()
        order[name] = {r.doc_id: 1000 * r.shard + r.slot for r in rows}
    assert order["a"] == order["b"] != order["c"]
    places = [order["a"][i] for i in range(4000)]
    mean = 3999 / 2
    related = sum((i - mean) * (p - mean) for i, p in enumerate(places)) / sum((i - mean) ** 2 for i in range(4000))
    assert abs(related) < 0.08  # five standard deviations of a random order
    # Neighbours by id don't stay close, and each shard gets its share of every range of ids.
    assert sum(abs(a - b) < 40 for a, b in zip(places, places[1:], strict=False)) < 200
    assert all(150 < sum(order["a"][i] // 1000 == s for i in range(k, k + 1000)) < 350 for s in range(4) for k in range(0, 4000, 1000))


def test_fewer_records_than_shards_and_none(spark, scratch):
    records = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert {r.slot for r in external_shuffle.write_shards(records, f"{scratch}/two", 8).collect()} == {0}
    assert external_shuffle.write_shards(records.limit(0), f"{scratch}/none", 8).count() == 0


def test_the_job_places_every_document(spark, sf0001):
    shards = external_shuffle.document_shards(spark, sf0001)
    assert shards.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    assert shards.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()

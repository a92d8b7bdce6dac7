"""Shards against a plain loop over the published algorithm."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from merchwise.llm.jobs import document_shards
from merchwise.llm.sharding import assign_shards, jump_hash


def jump(key: int, shards: int) -> int:
    key %= 2**64
    at, ahead = -1, 0
    while ahead < shards:
        at = ahead
        key = (key * 2862933555777941757 + 1) % 2**64
        ahead = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


def test_jump_hash_matches_the_published_loop(spark):
    keys = [0, 1, -1, 42, 2**63 - 1, -(2**63), *range(10**12, 10**12 + 200)]
    df = spark.createDataFrame([(k,) for k in keys], "key long")
    for shards in (1, 2, 8, 1000):
        got = {r[0]: r[1] for r in df.select("key", jump_hash(F.col("key"), shards)).collect()}
        assert got == {k: jump(k, shards) for k in keys}


def test_slots_are_gapless_and_growth_moves_rows_only_to_the_new_shard(spark):
    rows = [(i, "é" * (i % 7), i) for i in range(2000)] + [(None, None, 1), (5, "again", 2), (5, "again", 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = assign_shards(df, 8).collect()
    assert len(got) == len(rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) == set(range(8))
    assert Counter((r.doc_id, r.text) for r in got) == Counter((i, t) for i, t, _ in rows)
    assert assign_shards(df.limit(0), 8).count() == 0


def test_other_columns_stay_whatever_their_names(spark):
    names = ["_part", "_start", "_nth", "rows", "key", "at"]
    df = spark.createDataFrame([(7, "a", *"uvwxyz", 9)], ["doc_id", "text", *names, "Shard"])
    (got,) = assign_shards(df, 8).collect()
    assert [got[n] for n in names] == list("uvwxyz")
    assert got.asDict().keys() == {"doc_id", "text", *names, "shard", "slot", "grown_shard"}


def test_job_columns(spark, tmp_path):
    texts = [None, "", "é", "abc", "abc"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(document_shards(spark, str(tmp_path)).collect())
    assert [r.doc_id for r in got] == list(range(5))
    for r, text in zip(got, texts):
        data = (text or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "key")

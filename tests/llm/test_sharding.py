import zlib

from starlayer.llm import sharding
from tests.llm.made_up import DOCUMENTS, documents


def test_shards_hold_whole_groups_in_near_equal_sizes(spark):
    rows = documents(n=400)
    got = sharding.shard_documents(spark.createDataFrame(rows, DOCUMENTS), 4).collect()
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in got} == {d: (len(t) + 1, zlib.crc32(t)) for d, t in texts.items()}
    homes, loads, slots = {}, [0] * 4, [[] for _ in range(4)]
    for r in got:
        homes.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(len(s) == 1 for s in homes.values())
    assert max(loads) <= 1.01 * min(loads)
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_small_groups_go_by_bins(spark):
    rows = spark.range(20_000).selectExpr("id div 2 as g", "id % 2 + 5 - id % 2 as size")
    got = sharding.assign_shards(rows, ["g"], "size", 8, max_units=100)
    assert got.groupBy("g").agg({"shard": "max"}).count() == 10_000
    loads = [r[1] for r in got.groupBy("shard").sum("size").collect()]
    assert sum(loads) == 100_000 and max(loads) < 1.1 * min(loads)


def test_one_large_group_and_an_empty_table(spark):
    docs = spark.createDataFrame([(i, "same" if i < 50 else f"t{i}") for i in range(90)], "doc_id long, text string")
    assert len({r["shard"] for r in sharding.shard_documents(docs, 3).where("doc_id < 50").collect()}) == 1
    assert sharding.shard_documents(docs.limit(0), 3).count() == 0

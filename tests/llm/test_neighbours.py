import math

import numpy as np
import pytest

from starlayer.llm import neighbours


def exact(rows, k=20):
    rows = [(i, v) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    out = {}
    for i, v in zip(ids.tolist(), matrix):
        if i % 20 == 0:
            score = matrix @ v
            order = [j for j in np.lexsort((ids, -np.round(score, 12))) if ids[j] != i][:k]
            out[i] = [(int(ids[j]), score[j]) for j in order]
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_recall_and_scores(spark, sf001, folder):
    path = f"{sf001}/../{folder}"
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()]
    want = exact(rows)
    got = {}
    for r in sorted(neighbours.nearest_embeddings(spark, path).collect(), key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert got.keys() == want.keys()
    vectors = dict(rows)
    for q, found in got.items():
        assert [r for r, _, _ in found] == list(range(1, len(want[q]) + 1))
        assert found == sorted(found, key=lambda f: (-f[2], f[1]))
        assert all(s == pytest.approx(np.dot(np.array(vectors[q], float), np.array(vectors[i], float)), abs=1e-12) for _, i, s in found)
    hits = sum(len({i for _, i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.92 * sum(map(len, want.values()))


def test_copies_odd_vectors_and_few_rows(spark):
    same = [(i, [1.0, 2.0]) for i in range(0, 60)]
    odd = [(60, None), (80, [0.0, 0.0]), (100, [float("nan"), 1.0]), (120, [None, 1.0]), (140, []), (None, [1.0, 1.0]), (160, [1.0, 2.0, 3.0])]
    docs = spark.createDataFrame([*same, *odd], "vec_id long, embedding array<float>")
    got = neighbours.search(docs, "id % 20 = 0").orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in got if r["query_id"] == 20] == list(range(20))
    assert {r["query_id"] for r in got} == {0, 20, 40}
    few = neighbours.search(docs.where("vec_id < 4"), "id = 0").orderBy("rank").collect()
    assert [r["vec_id"] for r in few] == [1, 2, 3]
    assert neighbours.search(docs.where("vec_id = 60"), "id = 0").count() == 0


def test_parts_are_balanced():
    sample = np.random.default_rng(1).normal(size=(600, 8))
    part = neighbours.balanced_parts(sample, neighbours.neighbour_graph(sample, 10), 7)
    assert np.bincount(part).max() <= 1.1 * 600 / 7 + 2


def test_a_stored_vector_has_one_part_however_many_there_are(spark, monkeypatch):
    saved, keep = [], neighbours.checkpointed
    monkeypatch.setattr(neighbours, "checkpointed", lambda df: saved.append(df.dtypes) or keep(df))
    rng = np.random.default_rng(2)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(3000, 4)).tolist())]
    neighbours.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "id % 20 = 0")
    assert saved == [[("id", "bigint"), ("v", "array<double>"), ("part", "int")]] * 2

"""Operators that compare texts or vectors over a whole table, against brute force on small rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridwright.llm import mixing, near_duplicates, passages, vector_search


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    base = [[rng.choice("abcdefghijklmnopqrstuvwxyz") * 2 for _ in range(60)] for _ in range(6)]
    texts = [None, "", "one two", "ONE two", "one"]
    for _ in range(60):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(60)] = "zz"
        texts.append(" ".join(words))
    rows = [(1000 - i, t) for i, t in enumerate(texts)] + [(None, texts[5])]
    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    wanted = {(k, len(s), min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None))
              for (k, _), s, g in zip(rows, sets, group)}
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == wanted and len(got) == len(rows)


def test_mix_meets_its_targets(spark):
    rows = [(i, i % 7, ["a", "b", None][min(i % 5, 2)], 40 + i % 90) for i in range(2000)] + [(5000, None, "empty", 0)]
    result = mixing.mix(spark.createDataFrame(rows, "row long, doc_id long, source string, size long")).toPandas()
    assert len(result) == 2001 and (result.taken <= 3 * result["size"]).all()
    by_source = result[result.source_size > 0].groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by_source.taken / by_source.target - 1) < 0.03).all() and by_source.target.sum() == pytest.approx(result["size"].sum())


def test_permutation_is_one(spark):
    for n in (1, 2, 97):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(5)).alias("p")).toPandas().p
        assert sorted(got) == list(range(n))


def test_every_shared_passage_of_over_50_words_holds_a_shared_run():
    rng, hashes = random.Random(9), passages.SentenceHashes()

    def words(n):
        return [rng.choice("abcdefghijklmnop") + rng.choice("abcdefghijklmnop") for _ in range(n)]

    for _ in range(300):
        passage = words(51)
        found = []
        for _ in range(2):
            runs, _, _, whole = passages.sentence_runs(" ".join(words(rng.randrange(90)) + passage + words(rng.randrange(90))), hashes)
            found.append(set(runs[whole].tolist()))
        assert found[0] & found[1]


def test_repeated_passage_stays_with_the_smallest_key(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join(" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(9)) + "." for _ in range(n))
    shared = prose(8)
    rows = [(3, f"{prose(4)} {shared} {prose(4)}"), (1, f"{shared} {prose(3)}"), (2, prose(9)), (4, f"{shared}\n{shared}"), (5, None), (6, ""), (None, shared)]
    got = {r.doc_id: r for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].removed_chars == got[2].removed_chars == got[5].removed_chars == got[6].removed_chars == 0
    assert 0.8 * len(shared) < got[3].removed_chars <= len(shared) and got[4].removed_chars > 1.8 * len(shared)
    assert got[None].removed_chars >= 0.8 * len(shared)


def test_neighbours_of_a_small_table_are_exact(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 4)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(90, None), (91, [0.0] * 4), (92, [float("nan")] * 4), (3, vectors[3].tolist())]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    got = vector_search.nearest_vectors(table, table.where("id in (0, 3, 90)"), neighbours=5).toPandas()
    assert set(got.query_id) == {0, 3}
    for q in (0, 3):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        wanted = [i for i in np.lexsort((np.arange(30), distance)) if i != q][:5]
        assert got[got.query_id == q].sort_values("rank").vec_id.tolist() == wanted

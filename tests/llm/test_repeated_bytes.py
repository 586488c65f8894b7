"""Removal of repeated strings against a count of every string of that length."""

import random
from collections import Counter

import pytest

from gridwright.llm import repeated_bytes as rb


def brute(rows):
    n = rb.LENGTH
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(d[i:i + n] for d in data for i in range(len(d) - n + 1))
    out = []
    for (key, _), d in zip(rows, data):
        gone = [False] * (len(d) + 1)
        for i in range(len(d) - n + 1):
            if seen[d[i:i + n]] > 1:
                gone[i:i + n] = [True] * n
        edges = [i for i in range(len(d) + 1) if gone[i] != (i > 0 and gone[i - 1])]
        out.append((str(key), len(d), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(d, gone) if not g)))
    return sorted(out)


def texts(seed):
    rng = random.Random(seed)
    prose = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    shared = [prose(n) for n in (180, 199, 200, 201, 260, 900)]
    rows = [None, "", "short", "x" * 199, "y" * 200, "y" * 201, "z" * 900, "ab" * 400, "abcdefg" * 120, prose(3000)]
    for _ in range(60):
        parts = [prose(rng.randrange(120))]
        for _ in range(rng.randrange(4)):
            p = rng.choice(shared)
            a, b = sorted((rng.randrange(len(p)), rng.randrange(len(p) + 1)))
            parts += [p if rng.random() < 0.5 else p[a:b], prose(rng.randrange(120))]
        rows.append("".join(parts))
    rows += [rows[9], rows[9][:1500] + "#" + rows[9][1501:], rows[12], rows[12]]
    return [*enumerate(rows), (None, rows[20]), (3, rows[21])]


@pytest.mark.parametrize("seed, block, most", [(1, 2_000_000, 60_000), (2, 3000, 50), (3, 500, 6)])
def test_removed_bytes_equal_brute_force(spark, seed, block, most):
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts(seed)], "doc_id long, text string, data int").repartition(3)
    got = [(str(r.key), r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept)) for r in rb.without_repeated_bytes(docs, block_bytes=block, most_units=most).collect()]
    wanted = brute(texts(seed))
    assert sorted(got) == wanted


def test_empty_table(spark):
    assert rb.without_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""The five corpus stages over small made-up documents."""

import random
from collections import Counter

import corpus_pipeline
from gridwright.llm.piece_sampling import decode_pieces

CLASHING = ["row", "_row", "values", "terms", "spans", "_hash", "n_words", "kept", "key", "size", "copies", "document", "text_hash"]


def prose(rng, n=80):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def test_stages_take_effect_and_keep_clashing_columns(spark, scratch):
    rng = random.Random(8)
    texts = [prose(rng) for _ in range(40)]
    near = texts[0].split()
    near[5] = "changed"
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [
        (100, " ".join(near), "s0"), (None, texts[1], "s1"), (None, " ".join(near), None), (7, texts[0], "s1"),  # near and exact copies; 7 is a key twice
        (101, "too short", "s0"), (102, None, "s0"), (103, "again and again " * 60, "s2"),
        (104, prose(rng) + " write to made.up@example.org or +1 (555) 010-0199 now", "s1"),
    ]
    columns = ", ".join(f"{c} int" for c in CLASHING)
    docs = spark.createDataFrame([(k, t, "en", s, len(t or ""), *range(len(CLASHING))) for k, t, s in rows],
                                 f"doc_id long, text string, lang string, source string, n_chars long, {columns}").repartition(3)
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        seen[name] = docs.collect()
        assert [tuple(r[c] for c in CLASHING) == tuple(range(len(CLASHING))) for r in seen[name]].count(False) == 0, name
    sound, single, masked, mixed, pieces = seen.values()
    assert Counter(r.doc_id for r in sound) == Counter(k for k, _, _ in rows if k not in (101, 102, 103))
    assert sorted(r.doc_id for r in single) == [*range(40), 104]
    assert all(r.n_chars == len(r.text) for r in masked)
    text = next(r.text for r in masked if r.doc_id == 104)
    assert "example.org" not in text and "555" not in text
    assert {r.doc_id for r in mixed} <= {r.doc_id for r in masked} and len(mixed) > 20
    assert all(r.lossless for r in pieces)
    assert Counter(r.text for r in decode_pieces(docs).collect()) == Counter(r.text for r in mixed)


def test_mix_does_not_depend_on_how_rows_are_dealt(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 60 + i % 50), f"s{i % 4}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixes = [Counter(r.doc_id for r in corpus_pipeline.mix_sources(spark, docs.repartition(n), "").collect()) for n in (1, 7)]
    assert mixes[0] == mixes[1] and max(mixes[0].values()) <= 3


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0, name

"""Fill-in-the-middle texts against a plain restatement, and their way back."""

import hashlib
import random

from gridwright.llm import fill_in_middle as fim


def rewritten(key, text):
    """Form, prefix, middle and output of one text, from whole strings."""
    text = text or ""
    hexes = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(hexes[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return "plain", None, None, text
    if h[3] % 100 < 20:
        return "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def rows():
    rng = random.Random(2)
    texts = [None, "", "a", "<P", "x<M>y", "<S<P<M" * 50, "é🙂" * 30_000, "<" * 9000, "same", "same"]
    texts += ["".join(rng.choice("<>PSM a\n🙂") for _ in range(rng.randrange(12))) for _ in range(300)]
    return [*enumerate(texts), (None, "no key"), (None, "no key"), (7, "key again")]


def test_outputs_and_restored_texts(spark, monkeypatch):
    docs = spark.createDataFrame([(k, t, 0) for k, t in rows()], "doc_id long, text string, row int").repartition(5)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    wanted = []
    for k, t in rows():
        form, prefix, middle, output = rewritten(k, t)
        wanted.append((str(k), form, len(t or ""), str(prefix), str(middle), sha(output), sha(t or "")))
    pieces = fim.output_pieces(docs)
    assert sorted((str(r[0]), r[1], r[2], str(r[3]), str(r[4]), r[5], r[6]) for r in fim.digests(pieces).collect()) == sorted(wanted)
    outputs = sorted((str(k), o) for k, t in rows() for o in [rewritten(k, t)[3]])
    assert sorted((str(r.key), r.text) for r in fim.whole_texts(pieces).collect()) == outputs


def test_marks_cut_anywhere_are_found():
    output = "<S>tail <P<P>he<M>ad<M".replace("he<M>ad", "head<M>mid")
    for size in range(1, len(output) + 1):
        found = {}
        for section, piece in fim._sections("spm", [output[i:i + size] for i in range(0, len(output), size)]):
            found[section] = found.get(section, "") + piece
        assert found == {fim.SUFFIX: "tail <P", fim.PREFIX: "head", fim.MIDDLE: "mid<M"}


def test_empty_table(spark):
    assert fim.digests(fim.output_pieces(spark.createDataFrame([], "doc_id long, text string"))).count() == 0

"""Mined phrases against a count of every phrase of every piece."""

import random
import re
from collections import Counter

import pytest

from gridwright.llm import collocations as col


def brute(rows, most_words, least, most):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, most_words + 1):
                counts.update((lang, *words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        longer = [f for (other, *w), f in counts.items() if other == lang and f >= least and len(w) > len(words)
                  and any(w[i:i + len(words)] == words for i in range(len(w)))]
        if any(100 * f >= 50 * a for f in longer):
            continue
        cuts = [(1_000_000 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(words).encode(), a, counts[lang, *words[:k]], counts[lang, *words[k:]]))
    ranked, seen = [], Counter()
    for lang, score, _, phrase, a, left, right in sorted(out):
        seen[lang] += 1
        if seen[lang] <= most:
            ranked.append((lang, seen[lang], phrase.decode(), a, left, right, totals[lang], -score))
    return ranked


@pytest.mark.parametrize("most_words, least, most, block", [(3, 3, 2000, 24_000_000), (3, 10, 7, 50), (4, 2, 2000, 700), (2, 4, 2000, 1)])
def test_phrases_equal_brute_force(spark, most_words, least, most, block):
    rng = random.Random(most_words)
    vocabulary = ["The", "the", "ÉT", "ét", "a", "x-y", "\x1c", "🙂", "and", "of", "very", "long"]
    rows = [(None, None), ("en", ""), ("en", "..,;\n"), ("xx", "one two"), (None, "the the the the the")]
    for _ in range(80):
        words = [rng.choice(vocabulary[:rng.choice((3, 12))]) + rng.choice(["", "", "", "", ".", "\n", ",", "\t", "!?"]) for _ in range(rng.randrange(40))]
        rows.append((rng.choice(["en", "de", None]), " ".join(words)))
    rows += rows[10:14] * 3
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = sorted(tuple(r) for r in col.collocations(docs, most_words=most_words, least=least, most=most, block_chars=block).collect())
    assert got == sorted(brute(rows, most_words, least, most))


def test_no_rows_and_no_words(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert col.collocations(docs).count() == 0
    assert col.collocations(spark.createDataFrame([("en", None)], docs.schema)).count() == 0

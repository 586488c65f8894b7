"""Quality rule on repeated passages, found with a suffix array over the words of each text.

Suffixes are sorted by prefix doubling. Neighbours in that order share the longest common
prefixes, whose intervals are the repeated word runs of the text. The union of the runs gives
the share of the text that is said more than once; a text is rejected when that share or its
longest repeated run is too large.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from gridwright.llm.texts import map_texts

#: Shortest text that is kept, in words.
MIN_WORDS = 50
#: Largest percentage of words in three-word windows that occur again.
MAX_REPEATED_PERCENT = 50
#: A run of at least so many words that occurs again counts as a repeated passage.
PASSAGE_WORDS = 10
#: Largest share of words in repeated passages. Ordinary texts stay below it: they repeat a sentence or two.
MAX_PASSAGE_SHARE = 0.3
#: Longest repeated passage, as a share of the text's words. Two copies of it cover twice as much, so
#: this limit is below half of the one above.
MAX_LONGEST_SHARE = 0.125
SYMBOLS = "#*$%&|<>"

SCHEMA = StructType([
    *[StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                           "passage_words", "longest_repeat")],
    StructField("repeated_spans", ArrayType(ArrayType(IntegerType()))),
])


def sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of symbols, and per level k the rank of each position's window of 2**k symbols.

    The last symbol must be unique. Only suffixes that still share their window with another
    one are sorted again, so ordinary prose needs few passes.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    sizes = np.diff(np.r_[starts, n])
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(starts, sizes)
    levels = [rank.astype(np.int32)]
    open_slots = np.flatnonzero(np.repeat(sizes > 1, sizes))
    width = 1
    while open_slots.size:
        at = order[open_slots]
        key = rank[at] * n + rank[at + width]
        by = np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        order[open_slots] = at
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[starts, len(key)])
        rank[at] = np.repeat(open_slots[starts], sizes)
        levels.append(rank.astype(np.int32))
        open_slots = open_slots[np.repeat(sizes > 1, sizes)]
        width *= 2
    return order, levels


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run starting there that also occurs elsewhere."""
    order, levels = sorted_suffixes(symbols)
    before, after = order[:-1], order[1:]
    pairs = np.flatnonzero(levels[0][before] == levels[0][after])
    a, b = before[pairs], after[pairs]
    shared = np.zeros(len(pairs), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        shared += (levels[k][a + shared] == levels[k][b + shared]).astype(np.int64) << k
    common = np.zeros(len(symbols) + 1, np.int64)  # prefix shared by the suffixes in slots i - 1 and i
    common[pairs + 1] = shared
    longest = np.empty(len(symbols), np.int64)
    longest[order] = np.maximum(common[:-1], common[1:])
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Flags the positions inside the union of the repeated runs of at least so many symbols."""
    at = np.arange(len(longest))
    return np.maximum.accumulate(np.where(longest >= least, at + longest, 0)) > at


def measure(texts: list[str | None]) -> dict[str, list]:
    """The columns of SCHEMA for a group of texts; one suffix array serves the whole group."""
    out: dict[str, list] = {n: [] for n in SCHEMA.fieldNames()}
    parts, sizes, used = [], [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        words = data.split()  # bytes split at space, \t, \n, \v, \f and \r only
        own: defaultdict[bytes, int] = defaultdict(count(used).__next__)
        # The words of each text get numbers of their own, and a unique one ends it: runs never match across texts.
        parts.append(np.fromiter(map(own.__getitem__, words), np.int64, len(words)))
        used += len(own)
        parts.append(np.array([used]))
        used += 1
        sizes.append(len(words))
        lines = [x for x in data.split(b"\n") if x.strip()] if b"\n" in data else []
        out["n_words"].append(len(words))
        out["word_chars"].append(len(text or "") - len(data) + sum(map(len, words)))
        out["n_symbols"].append(sum(data.count(c) for c in SYMBOLS.encode()))
        out["n_dup_lines"].append(len(lines) - len(set(lines)))
    longest = repeat_lengths(np.concatenate(parts))
    starts = np.r_[0, np.cumsum(np.array(sizes) + 1)]
    passages = covered(longest, PASSAGE_WORDS)
    edges = np.flatnonzero(np.diff(np.r_[False, passages, False]))  # a text's last symbol never repeats
    spans = edges.reshape(-1, 2)
    first = np.searchsorted(spans[:, 0], starts)
    out["n_repeat_words"] = np.add.reduceat(covered(longest, 3), starts[:-1], dtype=np.int64)
    out["passage_words"] = np.add.reduceat(passages, starts[:-1], dtype=np.int64)
    out["longest_repeat"] = np.maximum.reduceat(longest, starts[:-1])
    out["repeated_spans"] = [(spans[first[i]:first[i + 1]] - starts[i]).tolist() for i in range(len(texts))]
    return out


def assess_repetition(docs: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Append word, symbol, line and repetition measures, base_failed and kept to every row.

    repeated_spans holds the repeated passages as [first word, word after the last]. A null,
    empty or blank text has no words and fails; repeated rows get equal results.
    """
    words, longest = F.col("n_words"), F.col("longest_repeat")
    failed = (words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * words)
    return (
        map_texts(docs, text, SCHEMA, lambda: measure, keep_text)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("passage_words") <= MAX_PASSAGE_SHARE * words)
                    & ((longest < PASSAGE_WORDS) | (longest <= MAX_LONGEST_SHARE * words)))
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and the verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return assess_repetition(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "passage_words", "longest_repeat", "repeated_spans")

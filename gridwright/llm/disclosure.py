"""Sanitising personal data, and the terms that give it away.

Personal values are found by their form. A reader who meets a masked value still sees the other
words of the document, so co-occurrence over the corpus estimates how well each term identifies
the value: the pointwise mutual information of value and term, as a share of the information that
the value itself carries. Terms above one threshold are replaced by a general word, above a higher
one they are removed, wherever they stand in the documents that hold the value.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from gridwright.llm.components import stored
from gridwright.llm.shingles import STEP, WordHashes, mixed
from gridwright.llm.texts import aside, Span, digest, map_texts, span_list

VALUE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*VALUE_KINDS, "term")
#: Words in a run by which copies of a text are told from other texts.
RUN_WORDS = 3
#: Distinct terms that a task counts before it hands the counts on.
HELD_TERMS = 500_000
#: Weight, in contexts, of the assumption that a term says nothing about a value.
PRIOR_CONTEXTS = 1.0
#: Disclosed share of a value's information from which a term is generalised, and removed.
GENERALISE, REMOVE = 0.8, 0.95

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind ties a match to the start of its digits, so long digit runs are read once.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGES = ".,;:!?\"'()[]{}<>*#$%&|"

FOUND = StructType([
    StructField("values", ArrayType(StructType([
        StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType()),
        StructField("id", LongType())]))),
    StructField("base_sha256", StringType()),
    StructField("_held", StringType()),
])
SPANS = ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType()),
    StructField("mask", StringType())]))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: the name runs back from each @, but not into the address before."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def personal_values(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers as (kind, start, end), each kind on its own."""
    spans = [("email", *s) for s in emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if 12 <= m.end() - m.start() and 12 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


def terms_of(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[str, int, int]]:
    """The words of a text in lower case and without punctuation, but for those that touch a taken place."""
    taken, k, reach = sorted(taken), 0, 0
    for m in WORD.finditer(text):
        while k < len(taken) and taken[k][0] < m.end():
            reach, k = max(reach, taken[k][1]), k + 1
        if m.start() >= reach and (term := m[0].strip(EDGES)):
            yield term.lower(), m.start(), m.end()


def _id(text: str, hashes: WordHashes) -> int:
    """A signed 64-bit number for a term or value."""
    return hashes[text.encode("utf-8", "surrogatepass")] - (1 << 63)


def _find(keep_text: bool) -> Callable[[list[str | None]], dict[str, list]]:
    hashes = WordHashes()

    def run(texts: list[str | None]) -> dict[str, list]:
        found = [personal_values(t or "") for t in texts]
        return {
            "values": [[{"kind": k, "start": a, "end": b, "id": _id(f"{k}:{t[a:b].lower()}", hashes)} for k, a, b in spans]
                       for t, spans in zip(texts, found)],
            "base_sha256": [digest(span_list(s, VALUE_KINDS)) for s in found],
            "_held": [t if s and not keep_text else None for t, s in zip(texts, found)],
        }

    return run


def contexts(words: np.ndarray) -> dict[int, int]:
    """For each distinct word hash, the smallest hash of the runs of words without it.

    Copies of a text share it, even with a few words changed.
    """
    runs = np.zeros(max(0, len(words) - RUN_WORDS + 1), np.uint64)
    for k in range(RUN_WORDS):
        runs = mixed(runs * STEP + words[k:len(runs) + k])
    terms = np.unique(words).tolist()
    if not len(runs):
        return dict.fromkeys(terms, 0)
    least = int(runs.argmin())
    out = dict.fromkeys(terms, int(runs[least] >> np.uint64(1)))
    for term in set(words[least:least + RUN_WORDS].tolist()):
        without = np.ones(len(runs), bool)
        for k in range(RUN_WORDS):
            without &= words[k:len(runs) + k] != np.uint64(term)
        out[term] = int(runs[without].min() >> np.uint64(1)) if without.any() else 0
    return out


def _document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row (_row, most, term, context) for each distinct term of each document that holds values."""
    hashes = WordHashes()
    for batch in batches:
        for row in batch.to_pylist():
            ids = [_id(t, hashes) for t, _, _ in terms_of(row["text"], [(v["start"], v["end"]) for v in row["values"]])]
            if ids:
                own = contexts(np.array(ids, np.int64).view(np.uint64))
                terms = np.fromiter(own, np.uint64, len(own)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), row["_row"])), pa.array(np.full(len(own), row["most"], float)), pa.array(terms),
                     pa.array(np.fromiter(own.values(), np.int64, len(own)))], ["_row", "most", "term", "context"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (term, n): the number of texts with each term, summed in the task."""
    hashes, held = WordHashes(), Counter()

    def counts() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array([hashes[t] - (1 << 63) for t in held], pa.int64()), pa.array(held.values(), pa.int64())], ["term", "n"])
        held.clear()
        return out

    for batch in batches:
        for text in batch.column(0).to_pylist():
            # The same words as in terms_of: bytes split at space, \t, \n, \v, \f and \r only.
            words = set((text or "").lower().encode("utf-8", "surrogatepass").split())
            held.update({w.strip(EDGES.encode()) for w in words})
            if len(held) > HELD_TERMS:
                yield counts()
    yield counts()


def term_counts(texts: DataFrame) -> DataFrame:
    """(term, with_term): the number of texts, of the one column given, that hold each term."""
    return texts.mapInArrow(_count_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("with_term"))


def disclosing_terms(held: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """(_row, term, disclosed) for the terms that give away a value of their document.

    held has the columns _row, text and values, counts those of term_counts, and total is the
    number of documents. disclosed is PMI(value; term) / information of the value: close to 1 when
    the term occurs with no other value. The share of the term's documents that hold the value is
    drawn towards the value's share of all documents, the less the more contexts were seen; so
    rare values are covered too. Contexts count by their effective number, so that thousands of
    copies of one text weigh as one.
    """
    mentions = held.select("_row", F.explode(F.array_distinct(F.transform("values", lambda v: v["id"]))).alias("id"))
    # Values in the same documents have the same terms: one stands for all of them.
    holders = mentions.groupBy("id").agg(F.count("*").alias("with_value"), F.bit_xor(F.xxhash64("_row")).alias("value"))
    values = mentions.join(holders, "id").select("_row", "value", "with_value").distinct()
    # No term in more documents than this can reach the lower threshold.
    most = F.col("with_value") * F.pow(total / F.col("with_value"), F.lit(1 - GENERALISE)) + 1
    values = stored(values.where(F.col("with_value") < total).withColumn("most", most))
    rows = held.join(values.groupBy("_row").agg(F.max("most").alias("most")), "_row").select("_row", "most", "text", "values")
    terms = (rows.mapInArrow(_document_terms, "_row long, most double, term long, context long")
             .join(counts, "term").where("with_term <= most").drop("most"))
    pairs = stored(terms.join(values, "_row").where("with_term <= most").drop("most"))
    usual = F.col("with_value") / total
    both, seen = F.col("both"), F.col("contexts")
    share = (seen * F.least(both / F.col("with_term"), F.lit(1.0)) + PRIOR_CONTEXTS * usual) / (seen + PRIOR_CONTEXTS)
    known = (
        pairs.groupBy("value", "term", "with_term", "with_value", "context").agg(F.count("*").alias("n"))
        .groupBy("value", "term", "with_term", "with_value")
        .agg(F.sum("n").alias("both"), (F.pow(F.sum("n"), 2) / F.sum(F.col("n") * F.col("n"))).alias("contexts"))
        .select("value", "term", (1 - F.log(share) / F.log(usual)).alias("disclosed"))
        .where(F.col("disclosed") >= GENERALISE)
    )
    return pairs.join(known, ["value", "term"]).groupBy("_row", "term").agg(F.max("disclosed").alias("disclosed"))


def _term_spans(text: str | None, values: list[dict], terms: list[dict] | None, hashes: WordHashes) -> list[dict]:
    """Spans of every place of the terms (term, disclosed) in the text."""
    if text is None or terms is None:
        return []
    masks = {x["term"]: x["disclosed"] for x in terms}
    out = []
    for term, start, end in terms_of(text, [(v["start"], v["end"]) for v in values]):
        if (disclosed := masks.get(_id(term, hashes))) is not None:
            mask = "" if disclosed >= REMOVE else "[number]" if any("0" <= c <= "9" for c in term) else "[word]"
            out.append({"kind": "term", "start": start, "end": end, "mask": mask})
    return out


@F.pandas_udf(SPANS)
def _places(text: pd.Series, values: pd.Series, terms: pd.Series) -> pd.Series:
    hashes = WordHashes()
    return pd.Series([_term_spans(*x, hashes) for x in zip(text, values, terms)], dtype=object)


@F.pandas_udf(StringType())
def _masked(text: pd.Series, values: pd.Series, terms: pd.Series) -> pd.Series:
    """The texts with their values and terms masked, in one pass over each."""
    hashes = WordHashes()

    def mask(t: str | None, held: list[dict], found: list[dict] | None) -> str | None:
        spans = [{"start": v["start"], "end": v["end"], "mask": f"[{v['kind']}]"} for v in ([] if held is None else held)]
        if t is None or not spans:
            return t
        parts, at = [], 0
        for s in sorted(spans + _term_spans(t, held, found, hashes), key=lambda s: (s["start"], -s["end"])):
            if s["start"] >= at:
                parts += [t[at:s["start"]], s["mask"]]
            at = max(at, s["end"])
        return "".join([*parts, t[at:]])

    return pd.Series([mask(*x) for x in zip(text, values, terms)], dtype=object)


def _values_and_terms(docs: DataFrame, text: str, keep_text: bool) -> DataFrame:
    """docs with values, the personal values of each row, terms, those that disclose one of them, and base_sha256.

    The text of rows with values is in _held, or stays in its own column with keep_text.
    """
    found = stored(map_texts(docs, text, FOUND, partial(_find, keep_text), keep_text)).withColumn("_row", F.monotonically_increasing_id())
    held = found.where(F.size("values") > 0).select("_row", F.col(text if keep_text else "_held").alias("text"), "values")
    terms = (
        disclosing_terms(held, term_counts((found if keep_text else docs).select(text)), found.count())
        .groupBy("_row").agg(F.collect_list(F.struct("term", "disclosed")).alias("terms"))
    )
    return found.join(terms, "_row", "left").drop("_row")


def find_disclosures(docs: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Append spans (kind, start, end, mask) of values and disclosing terms, and base_sha256, to every row.

    Offsets are code points. base_sha256 identifies the values alone. Null and empty texts have
    no spans; repeated rows get equal ones.
    """
    found = _values_and_terms(docs, text, keep_text)
    values = F.transform("values", lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.concat(F.lit("["), s["kind"], F.lit("]")).alias("mask")))
    whole = F.when(F.col("terms").isNotNull(), F.col(text if keep_text else "_held"))
    return found.withColumn("spans", F.concat(values, _places(whole, "values", "terms"))).drop("_held", "terms", "values")


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with personal values masked by their kind and disclosing terms generalised or removed."""
    return aside(docs, text, lambda rows: _values_and_terms(rows, "text", True).withColumn("text", _masked("text", "values", "terms")))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per kind, a digest of the values' places, and all spans, for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind"))))
    listed = F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(k) for k in KINDS]
    return find_disclosures(docs).select("doc_id", *counts[:4], "base_sha256", listed.alias("spans"), counts[4])

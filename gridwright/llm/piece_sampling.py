"""Sampled SentencePiece segmentations, and lossless decoding.

The pieces that match a word form a lattice. Forward filtering sums the weight of all paths to
each place; backward sampling then draws a path from the end, each piece in proportion to the
weight of the paths through it. Draws come from a hash of the row's key and the place, so a row
gets the same segmentation wherever and whenever it is encoded.

As in the library, a text gets a space in front, which decoding takes off again.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from xxhash import xxh3_64_intdigest

from gridwright.llm.pieces import SPACE, load_pieces
from gridwright.llm.shingles import MIX, STEP, mixed
from gridwright.llm.texts import groups_of_texts, map_texts

MODEL = "piece_bpe_32k.model"
#: A piece of rank r weighs exp(-SHARPNESS * (COST + log(r + 1))): fewer and more frequent pieces are likelier.
SHARPNESS, COST = 1.0, 6.0
#: Logarithm of the weight of a character that is no piece.
OTHER = -12.0
SEED = 11
#: Lattice edges that a task keeps before it starts anew, characters that new lattices are built for at a time,
#: and characters of texts that are sampled together.
MOST_EDGES, LATTICE_CHARS, SAMPLE_CHARS = 3_000_000, 200_000, 500_000
#: The trie's edges are found by a hash of so many bits.
SLOT_BITS = 20
#: A unit is a word with the blanks before it, however long.
UNIT = re.compile(r" *[^ \n]+| +|\n")

SCHEMA = StructType([
    StructField("pieces", ArrayType(IntegerType())), StructField("n_pieces", LongType()), StructField("lossless", BooleanType())])


class PieceSampler:
    """Draws segmentations from the lattices of the units met so far.

    The places of all lattices are numbered in one row. The edges into a place lie side by side,
    the heaviest first, each with the share of the place's weight that comes through it and the
    ones before it: nearly every draw ends at the first edge or the second.
    """

    def __init__(self, model: str):
        pieces = load_pieces(model)
        self.size, self.bytes = pieces.size, pieces.bytes
        best = max(pieces.scores.values())
        self.text = np.full(self.size, None, object)  # bytes of each piece
        for b, i in enumerate(self.bytes):
            self.text[i] = bytes([b])
        edges: dict[tuple[int, str], int] = {}
        ids, weights = [-1], [0.0]
        for piece, score in pieces.scores.items():
            node = 0
            for char in piece.replace(SPACE, " "):
                node = edges.setdefault((node, char), len(ids))
                if node == len(ids):
                    ids.append(-1)
                    weights.append(0.0)
            ids[node] = pieces.ids[piece]
            weights[node] = -SHARPNESS * (COST + math.log1p(min(best - score, pieces.size)))
            self.text[ids[node]] = piece.replace(SPACE, " ").encode()
        self.longest = max(map(len, pieces.ids))
        self.ids, self.weights = np.array(ids), np.array(weights)
        # The trie's edges as sorted keys: node times the number of code points, plus the character.
        keys = np.array([node * 0x110000 + ord(char) for node, char in edges])
        order = np.argsort(keys)
        self.keys, self.children = keys[order], np.array(list(edges.values()))[order]
        # Where a hash leads among the keys; -1 if several keys share it.
        slots, first, shared = np.unique(self.slot(self.keys), return_index=True, return_counts=True)
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)
        self.slots[slots] = np.where(shared > 1, -1, first)
        self.clear()

    def clear(self) -> None:
        self.ends: dict[str, int] = {}  # last place of each unit
        self.places = self.edges = 0  # how many; the columns below have room for more
        self.heads = np.empty(0, np.int32)  # first edge into each place
        self.shares, self.back, self.piece = np.empty(0, np.float32), np.empty(0, np.int32), np.empty(0, np.int32)

    def append(self, name: str, at: int, values: np.ndarray) -> None:
        """Write values at the end of a column, which grows by half or more when it is full."""
        column = getattr(self, name)
        if at + len(values) > len(column):
            column = np.concatenate([column[:at], np.empty(max(at // 2, len(values)), column.dtype)])
            setattr(self, name, column)
        column[at:at + len(values)] = values

    @staticmethod
    def slot(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * STEP >> np.uint64(64 - SLOT_BITS)).view(np.int64)

    def places_of(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is in self.keys, or any place if it is not there."""
        at = self.slots[self.slot(keys)]
        shared = np.flatnonzero(at < 0)
        at[shared] = np.minimum(np.searchsorted(self.keys, keys[shared]), len(self.keys) - 1)
        return at

    def matches(self, chars: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, trie node) of every piece found in chars that ends by its start's limit."""
        start, node, found = np.arange(len(chars)), np.zeros(len(chars), np.int64), []
        for k in range(self.longest):
            inside = start + k < limit[start]
            start, node = start[inside], node[inside]
            key = node * 0x110000 + chars[start + k]
            at = self.places_of(key)
            known = self.keys[at] == key
            start, node = start[known], self.children[at[known]]
            whole = self.ids[node] >= 0
            found.append((start[whole], start[whole] + k + 1, node[whole]))
        return tuple(map(np.concatenate, zip(*found)))

    def add_lattices(self, units: list[str]) -> None:
        """Forward filtering: append the lattices of new units."""
        sizes = np.array([len(u) for u in units])
        chars = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        lasts = np.cumsum(sizes)
        limit, first = np.repeat(lasts, sizes), np.repeat(lasts - sizes, sizes)
        start, end, node = self.matches(chars, limit)
        piece, weight = self.ids[node], self.weights[node]
        # A character that is no piece is spelled in bytes. Where these are several, its code stands for them until the end.
        single = np.ones(len(chars), bool)
        single[start[end == start + 1]] = False
        other = np.flatnonzero(single)
        start, end = np.r_[start, other], np.r_[end, other + 1]
        spelled = np.where(chars[other] < 128, np.array(self.bytes)[chars[other] % 128], self.size + chars[other])
        piece, weight = np.r_[piece, spelled], np.r_[weight, np.full(len(other), OTHER)]
        depth = end - first[start]
        order = np.argsort(depth << 35 | end << 8 | np.minimum(end - start, 255))
        start, end, piece, weight, depth = (x[order] for x in (start, end, piece, weight, depth))
        total, share = np.zeros(len(chars) + 1), np.empty(len(start))  # total: logarithms
        borders = np.searchsorted(depth, np.arange(1, sizes.max() + 2))
        for a, b in zip(borders[:-1], borders[1:]):
            value = weight[a:b] + np.where(start[a:b] == first[start[a:b]], 0, total[start[a:b]])
            heads = np.flatnonzero(np.r_[True, end[a + 1:b] != end[a:b - 1]])
            counts = np.diff(np.r_[heads, b - a])
            top = np.maximum.reduceat(value, heads)
            part = np.exp(value - np.repeat(top, counts))
            sums = np.add.reduceat(part, heads)
            total[end[a:b][heads]] = top + np.log(sums)
            share[a:b] = part / np.repeat(sums, counts)
        order = np.argsort(end << 28 | ((1 - share) * (1 << 19)).astype(np.int64) << 8 | end - start)
        start, end, piece, share = (x[order] for x in (start, end, piece, share))
        heads = np.flatnonzero(np.r_[True, end[1:] != end[:-1]])
        counts = np.diff(np.r_[heads, len(end)])
        for k in range(1, counts.max()):
            more = heads[counts > k] + k
            share[more] += share[more - 1]
        share[heads + counts - 1] = 1
        self.append("heads", self.places, self.edges + heads)
        self.append("shares", self.edges, share)
        self.append("back", self.edges, np.where(start == first[start], -1, self.places + start))
        self.append("piece", self.edges, piece)
        self.edges += len(start)
        self.ends.update(zip(units, (self.places + lasts).tolist()))
        self.places += len(chars)

    def sample(self, texts: list[str], seeds: list[int]) -> list[np.ndarray]:
        """Backward sampling: the drawn pieces of each text."""
        if self.edges > MOST_EDGES:
            self.clear()
        found = [UNIT.findall(t) for t in texts]
        units, ends = list(chain.from_iterable(found)), self.ends
        new = [u for u in dict.fromkeys(units) if u not in ends]
        borders = np.flatnonzero(np.diff(np.cumsum(np.fromiter(map(len, new), np.int64, len(new))) // LATTICE_CHARS)) + 1
        for a, b in zip([0, *borders], [*borders, len(new)]):
            if a < b:
                self.add_lattices(new[a:b])
        at = np.fromiter(map(ends.__getitem__, units), np.int64, len(units))
        counts = np.array([len(own) for own in found])
        firsts = np.cumsum(counts) - counts
        seed = np.repeat(np.array(seeds, np.uint64), counts) + (np.arange(len(at)) - np.repeat(firsts, counts)).astype(np.uint64) * STEP
        unit, taken = np.arange(len(at)), []
        length = np.zeros(len(at), np.int64)
        while len(unit):
            draw = (mixed(seed[unit] + np.uint64((len(taken) + 1) * int(MIX[0]) % (1 << 64))) >> np.uint64(11)) * 2.0 ** -53
            edge = self.heads[at - 1]
            beyond = np.flatnonzero(draw >= self.shares[edge])
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[draw[beyond] >= self.shares[edge[beyond]]]
            taken.append((unit, self.piece[edge]))
            length[unit] += 1
            at = self.back[edge]
            unit, at = unit[at >= 0], at[at >= 0]
        borders = np.r_[0, np.cumsum(length)]
        out = np.empty(borders[-1], np.int64)
        for step, (unit, pieces) in enumerate(taken):
            out[borders[unit + 1] - 1 - step] = pieces
        own = np.r_[firsts, len(length)]
        return [self.spelled(out[borders[a]:borders[b]]) for a, b in zip(own[:-1], own[1:])]

    def spelled(self, pieces: np.ndarray) -> np.ndarray:
        """pieces with the characters outside the vocabulary written as byte pieces."""
        if not len(pieces) or pieces.max() < self.size:
            return pieces
        at = np.flatnonzero(pieces >= self.size)
        spelled = [[self.bytes[b] for b in chr(p - self.size).encode("utf-8", "surrogatepass")] for p in pieces[at].tolist()]
        counts = np.ones(len(pieces), np.int64)
        counts[at] = [len(s) for s in spelled]
        out = np.repeat(pieces, counts)
        out[np.repeat(pieces >= self.size, counts)] = [b for s in spelled for b in s]
        return out

    def decode(self, pieces: Sequence[int] | np.ndarray) -> str:
        return b"".join(self.text[np.asarray(pieces, np.int64)].tolist()).decode("utf-8", "surrogatepass")[1:]


@lru_cache(maxsize=1)
def _sampler(model: str) -> PieceSampler:
    """One sampler for all tasks of a worker process."""
    return PieceSampler(model)


def _encode(model: str) -> Callable[[list[str | None], list], dict[str, list]]:
    sampler = _sampler(model)

    def run(texts: list[str | None], keys: list) -> dict[str, list]:
        seeds = [xxh3_64_intdigest(f"{SEED}:{k}") for k in keys]
        drawn, at = [], 0
        for some in groups_of_texts([" " + t if t else "" for t in texts], SAMPLE_CHARS):
            drawn += sampler.sample(some, seeds[at:at + len(some)])
            at += len(some)
        return {
            "pieces": [None if t is None else p.astype(np.int32) for t, p in zip(texts, drawn)],
            "n_pieces": [len(p) for p in drawn],
            "lossless": [sampler.decode(p) == (t or "") for t, p in zip(texts, drawn)],
        }

    return run


def encode_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", model: str = MODEL, keep_text: bool = False) -> DataFrame:
    """Append pieces, n_pieces and lossless (whether decoding gives the text back) to every row.

    Rows with equal key and text get equal pieces. A null text has null pieces, an empty one none.
    """
    return map_texts(docs, text, SCHEMA, partial(_encode, model), keep_text, key)


def decode_pieces(rows: DataFrame, pieces: str = "pieces", text: str = "text", model: str = MODEL) -> DataFrame:
    """Append the text that each row's pieces spell."""
    @F.pandas_udf(StringType())
    def decode(column: pd.Series) -> pd.Series:
        return column.map(lambda p: None if p is None else _sampler(model).decode(p))

    return rows.withColumn(text, decode(pieces))


def piece_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document."""
    return encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))

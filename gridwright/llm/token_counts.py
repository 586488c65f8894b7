"""Token counts of texts by a finite-state transducer compiled from a byte-pair vocabulary.

The encoding of a prefix of a text ends in exactly one token, and it follows from the tokens that
end where that one begins. A state therefore keeps the ends that a longer token may still start
from. Reading a character leads to one next state and emits how many tokens the encoding gained
(or lost, where a merge joins tokens). States are built when a text first needs them.

A text is cut into chunks. Each chunk becomes a map: its first unit, which depends on the state
it is entered in, the count of the units that don't, and the state it is left in. Maps compose in
any grouping, so chunks combine by a pairwise scan.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridwright.llm.pieces import SPACE, Pieces, load_pieces
from gridwright.llm.texts import map_texts

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
CHUNK_CHARS = 65_536
#: Tables that a task rebuilds once they hold so many entries.
MOST_UNITS, MOST_STATES = 600_000, 250_000

SCHEMA = StructType([StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])


class ChunkMap(NamedTuple):
    """What a chunk does to the state it is entered in: run head from there, add count, leave in state (None: where head ends)."""

    head: str
    count: int
    state: dict | None


class TokenTransducer:
    """Counts tokens as the byte-pair encoder of a SentencePiece model with byte fallback would emit them.

    A state is (suffix, ends): suffix is the longest end of the text that begins a piece, and
    ends has (length, last token, tokens) for each shorter or equal end that does; tokens is
    relative to the count at the state itself.
    """

    START = ("", ((0, None, 0),))

    def __init__(self, pieces: Pieces):
        self.scores = pieces.scores
        self.chars = {c for p in self.scores for c in p}
        self.prefixes = {p[:n] for p in self.scores for n in range(len(p))}
        self.start: dict = {None: self.START}
        self.states: dict[tuple, dict] = {self.START: self.start}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.units: dict[str, int] = {}
        # No piece has a space after another character, nor a line end: neither unit needs the one before.
        line = "\n" if "\n" not in self.chars else ""
        self.unit = re.compile(f"{SPACE}+[^{SPACE}{line}]*|[^{SPACE}{line}]+" + (f"|\n[^{SPACE}\n]*" if line else ""))

    def merged(self, text: str) -> list[str]:
        """The encoding of a short text, by its definition: join the best-scored pair, leftmost first."""
        tokens = list(text)
        while True:
            found = [(self.scores[t], -i) for i in range(len(tokens) - 1) if (t := tokens[i] + tokens[i + 1]) in self.scores]
            if not found:
                return tokens
            i = -max(found)[1]
            tokens[i:i + 2] = [tokens[i] + tokens[i + 1]]

    def follows(self, last: str | None, token: str) -> bool:
        """Whether an encoding can have token right after last."""
        key = (last or "", token)
        if key not in self.pairs:
            self.pairs[key] = self.merged(key[0] + token) == ([last, token] if last else [token])
        return self.pairs[key]

    def step(self, state: tuple, char: str) -> tuple[tuple, int]:
        """Build the transition of state on char: the next state and the tokens emitted."""
        suffix, ends = state
        if char not in self.chars:
            return self.START, len(char.encode("utf-8", "surrogatepass"))
        for length, last, tokens in ends:
            token = suffix[len(suffix) - length:] + char
            if token in self.scores and self.follows(last, token):
                emitted = tokens + 1
                break
        text = suffix + char
        kept = [(n + 1, last, tokens - emitted) for n, last, tokens in ends if text[len(text) - n - 1:] in self.prefixes]
        kept.append((0, token, 0))
        return (text[len(text) - kept[0][0]:], tuple(kept)), emitted

    def state(self, key: tuple) -> dict:
        """The state of that description: its transitions by character, and the description under None."""
        found = self.states.get(key)
        if found is None:
            if len(self.states) > MOST_STATES:
                self.states.clear()
                self.pairs.clear()
                self.start.clear()
                self.start[None] = self.START
                self.states[self.START] = self.start
            found = self.states.setdefault(key, {None: key})
        return found

    def run(self, state: dict, text: str) -> tuple[dict, int]:
        """Read text from state: the state reached and the tokens emitted on the way."""
        total = 0
        for char in text:
            edge = state.get(char)
            if edge is None:
                key, emitted = self.step(state[None], char)
                edge = state[char] = (self.state(key), emitted)
            state, emitted = edge
            total += emitted
        return state, total

    def unit_count(self, unit: str) -> int:
        if len(self.units) > MOST_UNITS:
            self.units.clear()
        self.units[unit] = n = self.run(self.start, unit)[1]
        return n

    def chunk_map(self, chunk: str) -> ChunkMap:
        units = self.unit.findall(chunk)
        if len(units) < 2:
            return ChunkMap(chunk, 0, None)
        known = self.units
        inner = sum([known[u] if u in known else self.unit_count(u) for u in units[1:-1]])
        state, last = self.run(self.start, units[-1])
        return ChunkMap(units[0], inner + last, state)

    def compose(self, first: ChunkMap, second: ChunkMap) -> ChunkMap:
        if first.state is None:
            return ChunkMap(first.head + second.head, second.count, second.state)
        state, joined = self.run(first.state, second.head)
        return ChunkMap(first.head, first.count + joined + second.count, second.state or state)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        maps = [self.chunk_map(text[i:i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self.run(self.start, maps[0].head)[1] + maps[0].count


@lru_cache(maxsize=1)
def _transducer(model: str) -> TokenTransducer:
    """One transducer for all tasks of a worker process."""
    return TokenTransducer(load_pieces(model))


def _counter(model: str) -> Callable[[list[str | None]], dict[str, list[int]]]:
    count = _transducer(model).count
    return lambda texts: {
        "n_bytes": [len((t or "").encode("utf-8", "surrogatepass")) for t in texts],
        "n_tokens": [count(t) for t in texts],
    }


def count_tokens(docs: DataFrame, text: str = "text", model: str = MODEL, keep_text: bool = False) -> DataFrame:
    """Append n_bytes and n_tokens to every row; null and empty texts have none of either.

    Strings that look like special tokens are ordinary text, and nothing is added around a text.
    """
    return map_texts(docs, text, SCHEMA, partial(_counter, model), keep_text)


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)

"""Secret scan: fixed patterns, and a linear-chain conditional random field over the words.

The field tags each word as the begin of a secret, inside one, or outside, from its shape, the
shapes of its neighbours and how much the text looks like a settings file. It is trained on
generated lines; decoding is by Viterbi.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gridwright.llm.texts import Span, digest, map_texts, span_list

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "tagged")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]++")
HEX = re.compile(r"[0-9a-f]{32,}+")
ONLY_HEX = bytes(ord("h") if chr(c) in "0123456789abcdef" else ord(" ") for c in range(256))
WORD = re.compile(r"[^\x20\x09-\x0D]+")

OUTSIDE, BEGIN, INSIDE = range(3)
#: What a word's shape says, one bit each.
SHAPE = (
    re.compile(rb"(?i)pass(?:wor)?d?|passwd|pwd|secret|token|api|key|credential|auth|bearer|private"),  # names a secret
    re.compile(rb"^[\"']*[:=]+[\"']*$|[:=][\"']*$"),  # ends in an assignment
    re.compile(rb"^[\"']?(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}[\"',;]*$"),  # long, letters with digits
    re.compile(rb"(?:[a-z][0-9]|[0-9][a-z]|[A-Z][0-9]|[0-9][A-Z]).*(?:[A-Za-z][0-9]|[0-9][A-Za-z])"),  # they alternate
    re.compile(rb"^[^a-z]*[a-z][^A-Z]*[A-Z][^a-z]*[a-z]"),  # mixed case inside
    re.compile(rb"^[^A-Za-z]*$"),  # no letters
    re.compile(rb"[@\\]|://|\.[a-z]{2,4}(?:/|$)"),  # an address or path
    re.compile(rb"^[\"']?.{8,}$"),  # eight characters or more
    re.compile(rb"[\x80-\xff]"),  # letters beyond ASCII
    re.compile(rb"^[\"']?[A-Za-z]+[\"'.,;:!?]*$"),  # a plain word
)
CLASSES = 1 << len(SHAPE)
BITS = (np.arange(CLASSES)[:, None] >> np.arange(len(SHAPE)) & 1).astype(float)
#: Examples the field is trained on, words in each, steps and step size of the gradient ascent.
EXAMPLES, WINDOW, STEPS, RATE, DECAY = 3000, 14, 300, 0.3, 1e-4

SCHEMA = StructType([
    *[StructField(f"n_{k}", LongType()) for k in KINDS],
    StructField("base_sha256", StringType()), StructField("spans", StringType())])


class Shapes(dict):
    """The shape class of each word, remembered for the words met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        self[word] = value = sum(1 << i for i, p in enumerate(SHAPE) if p.search(word))
        return value


def settings_share(words: list[bytes], text: bytes) -> float:
    """How much a text looks like a settings file: assignment signs per word, at most 1."""
    return min(1.0, 4 * (text.count(b"=") + text.count(b": ")) / max(1, len(words)))


def example(rng: random.Random) -> tuple[list[bytes], list[int], float]:
    """A made-up line with its tags. No value in it is a real credential."""
    plain = lambda: "".join(rng.choice(["th", "er", "on", "an", "re", "le", "ch", "ti", "es", "de", "é", "ü"]) for _ in range(rng.randint(1, 5)))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    value = lambda: "".join(rng.choice(letters + rng.choice(["", "+/", "_-"])) for _ in range(rng.randint(16, 44)))
    number = lambda: rng.choice([str(rng.randrange(10 ** rng.randint(1, 16))), ".".join(str(rng.randrange(256)) for _ in range(4)), f"+1 ({rng.randrange(999)}) 555-{rng.randrange(9999)}"])
    address = lambda: rng.choice([f"{plain()}.{rng.randrange(99)}@mail.example.com", f"https://www.example.org/{plain()}/{rng.randrange(999)}?ref={plain()}", f"/{plain()}/{plain()}.txt"])
    marked = lambda: plain() + rng.choice([".", ",", "!!", "***", "$$$", "&&&", "|", "\"", ":"])
    other = lambda: rng.choices([plain, lambda: plain().title(), lambda: plain().upper(), marked, number, address, lambda: "="], [50, 8, 6, 14, 5, 5, 2])[0]()
    words: list[str] = []
    tags: list[int] = []
    while len(words) < WINDOW:
        kind = rng.random()
        if kind < 0.06:
            name = rng.choice(["pwd", "client_secret", "auth_token", "private_key", "credential", "apikey", "DB_PASS"])
            sign = rng.choice([[name, "="], [name + ":"], [name + "="], ["Authorization:", "Bearer"], [f'"{name}"', ":"]])
            secret = [value() for _ in range(rng.choice([1, 1, 1, 2]))]
            words += [*sign, *secret]
            tags += [OUTSIDE] * len(sign) + [BEGIN] + [INSIDE] * (len(secret) - 1)
        elif kind < 0.1:  # a name or a sign without a secret after it
            words += [rng.choice(["token", "key", "secret", "password", "author", "passed"]), rng.choice([plain(), "is", "=", ":"]), plain()]
            tags += [OUTSIDE] * 3
        else:
            own = other().split()
            words += own
            tags += [OUTSIDE] * len(own)
    line = [w.encode() for w in words[:WINDOW]]
    return line, tags[:WINDOW], settings_share(line, b" ".join(line))


class Field:
    """Weights of the conditional random field, and decoding with them."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        n = len(SHAPE)
        self.own, self.before, self.after = (BITS @ weights[i * n:(i + 1) * n] for i in range(3))
        self.bias, self.file = weights[3 * n], weights[3 * n + 1]
        self.moves = moves
        # A tag that leads by more than what two moves can make up is right whatever its neighbours are.
        self.lead = 2 * (moves.max() - moves.min())

    def decode(self, classes: np.ndarray, share: float) -> dict[int, int]:
        """The tags other than OUTSIDE by word index, on the best path."""
        if not len(classes):
            return {}
        scores = self.own[classes] + self.bias + share * self.file
        scores[1:] += self.before[classes[:-1]]
        scores[:-1] += self.after[classes[1:]]
        open_ = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= self.lead)
        tags: dict[int, int] = {}
        for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1) if len(open_) else []:
            best, back = np.zeros(3), []
            for k, i in enumerate(run):  # the words around a run are outside for certain
                moves = self.moves[OUTSIDE][None, :] + np.array([[0], [-np.inf], [-np.inf]]) if k == 0 and i else self.moves
                paths = (best[:, None] + moves) if k or i else np.zeros((3, 3))
                back.append(paths.argmax(axis=0))
                best = paths.max(axis=0) + scores[i]
            tag = int((best + (self.moves[:, OUTSIDE] if run[-1] + 1 < len(classes) else 0)).argmax())
            for i, came in zip(run[::-1], back[::-1]):
                if tag != OUTSIDE:
                    tags[int(i)] = tag
                tag = int(came[tag])
        return dict(sorted(tags.items()))


def train(examples: int = EXAMPLES, seed: int = 7) -> Field:
    """Fit the field to generated lines by maximum likelihood (forward-backward and Adagrad)."""
    rng, shapes = random.Random(seed), Shapes()
    lines = [example(rng) for _ in range(examples)]
    x = np.array([[shapes[w] for w in words] for words, _, _ in lines])
    y = np.eye(3)[np.array([tags for _, tags, _ in lines])]
    bits, n = BITS[x], len(SHAPE)
    f = np.zeros((*x.shape, 3 * n + 2))
    f[:, :, :n], f[:, 1:, n:2 * n], f[:, :-1, 2 * n:3 * n], f[:, :, 3 * n] = bits, bits[:, :-1], bits[:, 1:], 1
    f[:, :, 3 * n + 1] = np.array([share for _, _, share in lines])[:, None]
    weights, moves = np.zeros((f.shape[2], 3)), np.zeros((3, 3))
    seen_w, seen_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    pairs = np.einsum("lta,ltb->ab", y[:, :-1], y[:, 1:])
    flat = f.reshape(-1, f.shape[2])
    for _ in range(STEPS):
        e, m = np.exp(f @ weights), np.exp(moves)
        a, b = np.empty_like(e), np.ones_like(e)
        a[:, 0] = e[:, 0] / e[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, WINDOW):
            a[:, t] = (a[:, t - 1] @ m) * e[:, t]
            a[:, t] /= a[:, t].sum(axis=1, keepdims=True)
        for t in range(WINDOW - 2, -1, -1):
            b[:, t] = (b[:, t + 1] * e[:, t + 1]) @ m.T
            b[:, t] /= b[:, t].sum(axis=1, keepdims=True)
        p = a * b
        p /= p.sum(axis=2, keepdims=True)
        q = a[:, :-1, :, None] * m * (b[:, 1:] * e[:, 1:])[:, :, None, :]
        q /= q.sum(axis=(2, 3), keepdims=True)
        for value, seen, up in ((weights, seen_w, flat.T @ (y - p).reshape(-1, 3) / examples - DECAY * weights),
                                (moves, seen_m, (pairs - q.sum(axis=(0, 1))) / examples - DECAY * moves)):
            seen += up ** 2
            value += RATE * up / np.sqrt(seen)
    return Field(weights, moves)


def pattern_spans(text: str, data: bytes) -> list[Span]:
    """Secrets of known forms as (kind, start, end), each kind on its own."""
    spans: list[Span] = []
    lower = data.lower()
    if any(name in lower for name in NAMES):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if b"AKIA" in data:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    if b"h" * 32 in data.translate(ONLY_HEX):
        spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return spans


def tagged_spans(text: str, tags: dict[int, int], known: list[Span]) -> list[Span]:
    """Character spans of the tagged words, without quotes; those that meet a known span are dropped."""
    words = [m.span() for m in WORD.finditer(text)]
    spans: list[list[int]] = []
    for i, tag in tags.items():
        start, end = words[i]
        own = text[start:end]
        start, end = start + len(own) - len(own.lstrip("\"'")), end - len(own) + len(own.rstrip("\"',;"))
        if tag == INSIDE and i - 1 in tags:
            spans[-1][1] = end
        else:
            spans.append([start, end])
    return [("tagged", a, b) for a, b in spans if a < b and not any(a < y and x < b for _, x, y in known)]


def _scan(field: Field) -> Callable[[list[str | None]], dict[str, list]]:
    shapes = Shapes()

    def run(texts: list[str | None]) -> dict[str, list]:
        out: dict[str, list] = {n: [] for n in SCHEMA.fieldNames()}
        for text in texts:
            text = text or ""
            data = text.encode("utf-8", "surrogatepass")
            words = data.split()
            known = pattern_spans(text, data)
            tags = field.decode(np.fromiter(map(shapes.__getitem__, words), np.int64, len(words)), settings_share(words, data))
            spans = known + (tagged_spans(text, tags, known) if tags else [])
            for k in KINDS:
                out[f"n_{k}"].append(sum(s[0] == k for s in spans))
            out["base_sha256"].append(digest(span_list(known, PATTERN_KINDS)))
            out["spans"].append(span_list(spans, KINDS))
        return out

    return run


def scan_secrets(docs: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Append the number of secrets per kind, base_sha256 and spans to every row.

    spans lists kind:start:end in code points; base_sha256 identifies those of the fixed
    patterns. Null and empty texts hold none.
    """
    return map_texts(docs, text, SCHEMA, partial(_scan, train()), keep_text)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return scan_secrets(docs).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_tagged")

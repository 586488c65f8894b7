"""Vocabulary of a SentencePiece model file, as plain values that Spark ships to the tasks."""

from __future__ import annotations

import os
from typing import NamedTuple

SPACE = "▁"  # how pieces write a space


class Pieces(NamedTuple):
    """ids and scores of the ordinary pieces, the ids of the 256 byte pieces, and the vocabulary size."""

    ids: dict[str, int]
    scores: dict[str, float]
    bytes: list[int]
    size: int


def load_pieces(model: str) -> Pieces:
    """Read a SentencePiece model with byte fallback.

    model is the path of a .model file, or a file name in the folder that TOKENIZER_DIR names.
    """
    from sentencepiece import SentencePieceProcessor

    path = model if os.path.isabs(model) else os.path.join(os.environ.get("TOKENIZER_DIR", ""), model)
    p = SentencePieceProcessor(model_file=path)
    size = p.get_piece_size()
    plain = [i for i in range(size) if not (p.is_control(i) or p.is_unknown(i) or p.is_unused(i) or p.is_byte(i))]
    return Pieces(
        {p.id_to_piece(i): i for i in plain},
        {p.id_to_piece(i): p.get_score(i) for i in plain},
        [i for i in range(size) if p.is_byte(i)],
        size,
    )

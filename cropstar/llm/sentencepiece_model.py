"""Reading SentencePiece model files and cutting text where no piece crosses.

A SentencePiece model marks spaces with U+2581 inside its pieces.  If that
mark never follows another character within a piece, no piece crosses from
a word into the spaces before the next one; if no piece holds a line
break, none crosses it either.  Text cut at such places gives the same ids
chunk by chunk as in one go.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field

SPACE_MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"

# Piece types of the model format.
UNKNOWN, CONTROL, BYTE = 2, 3, 6


def load_model(folder: str | None = None, file: str = MODEL_FILE) -> bytes:
    """A model file's bytes; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), "rb") as f:
        return f.read()


@dataclass
class PieceModel:
    """Vocabulary and normaliser settings of a parsed model file."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    is_bpe: bool
    add_dummy_prefix: bool
    byte_fallback: bool
    unk_id: int
    _chunks: re.Pattern = field(init=False, repr=False)

    def __post_init__(self):
        crossing = any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p) for p in self.pieces)
        breaks = any("\n" in p for p in self.pieces)
        self._chunks = re.compile(r"(?s).+" if crossing else " *[^ ]+| +" if breaks
                                  else " *[^ \n]+|\n| +")

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        """Read the model protobuf.

        Only the identity normaliser without removal of extra spaces is
        supported, as text then decodes to what was encoded.
        """
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(data)
        norm, trainer = proto.normalizer_spec, proto.trainer_spec
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.escape_whitespaces:
            raise ValueError("only models with the identity normaliser are supported")
        return cls([p.piece for p in proto.pieces], [p.score for p in proto.pieces],
                   [p.type for p in proto.pieces], trainer.model_type == trainer.BPE,
                   norm.add_dummy_prefix, trainer.byte_fallback,
                   next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN))

    def chunks(self, text: str) -> list[str]:
        """``text`` with the dummy space before it, cut where no piece crosses."""
        if not text:
            return []
        return self._chunks.findall(f" {text}" if self.add_dummy_prefix else text)

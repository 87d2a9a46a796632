"""Load the vocabulary from a SentencePiece model file."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

from stocktide.errors import InvalidArgumentError

SPACE_MARK = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with byte fallback. Pieces are stored with literal spaces instead of ``SPACE_MARK``.

    Pieces with a lower rank are merged first. ``surfaces`` maps each token id to its decoded bytes.
    """

    ids: dict[str, int]
    ranks: dict[str, float]
    byte_ids: tuple[int, ...]
    surfaces: tuple[bytes, ...]
    begin_id: int
    end_id: int
    leading_space: bool


def load_piece_model(path: str) -> PieceModel:
    """Load a local ``.model`` file. The vocabulary is shipped to executors with their tasks.

    Models that normalize their input, have user-defined pieces or lack byte fallback are rejected.
    """
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    trainer, normalizer, denormalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(spec_field, b"")))
        for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    ids = {}
    ranks = {}
    byte_ids = {}
    surfaces = []
    piece_types = set()
    for piece_id, piece in enumerate(
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    ):
        text = piece[_TEXT].decode().replace(SPACE_MARK, " ")
        piece_type = piece.get(_KIND, _NORMAL)
        piece_types.add(piece_type)
        if piece_type == _NORMAL:
            ids[text], ranks[text] = (
                piece_id,
                -struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0],
            )
            surfaces.append(text.encode())
        elif piece_type == _BYTE:
            surfaces.append(bytes([int(text.strip("<>"), 16)]))
            byte_ids[surfaces[-1][0]] = piece_id
        else:
            surfaces.append(
                trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
                if piece_type == _UNKNOWN
                else b""
            )

    requirements = {
        "be of the BPE type": trainer.get(_MODEL_TYPE) == _BPE,
        "have byte fallback": len(byte_ids) == 256,
        "have no user-defined or unused pieces": piece_types
        <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
        "leave characters as they are": not (
            normalizer.get(_CHARACTER_MAP) or denormalizer.get(_CHARACTER_MAP)
        ),
        "keep and mark all spaces": not normalizer.get(_SQUEEZE_SPACES, 1)
        and normalizer.get(_ESCAPE_SPACES, 1),
        "put spaces before words": not (
            trainer.get(_SPACE_AS_SUFFIX) or any(re.search("[^ ] ", p) for p in ids)
        ),
        "have a piece for each character of its pieces": set("".join(ids))
        <= ids.keys(),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise InvalidArgumentError(f"The model {path} must {' and '.join(unmet)}.")
    return PieceModel(
        ids,
        ranks,
        tuple(byte_ids[byte] for byte in range(256)),
        tuple(surfaces),
        begin_id=trainer.get(_BEGIN_ID, 1),
        end_id=trainer.get(_END_ID, 2),
        leading_space=bool(normalizer.get(_DUMMY_PREFIX, 1)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )

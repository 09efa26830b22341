"""Load a SentencePiece model file into the lookup tables used for encoding and decoding."""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from sellerbooks.llm.arrays import flatten_bytes, split_at_boundaries

# SentencePiece represents a space with this marker. Here both are represented as a plain space.
SPACE_MARKER = "\u2581"

_SCORE = pa.float32()
_PIECE = pa.struct(
    {
        "piece": pa.string(),
        "id": pa.int32(),
        "score": _SCORE,
        "seam": pa.int32(),
        "joined_at": pa.list_(_SCORE),
    }
)


@dataclass(frozen=True)
class PieceModel:
    """A lossless BPE or unigram model: it uses byte fallback, and its only normalisation is a prefix space.

    Attributes:
        serialized: The raw bytes of the model file.
        table: Each ``piece`` that encoding can produce, with its ``id`` and ``score``. For a BPE model, ``joined_at``
            holds the merge score at each character boundary within the piece, and ``seam`` is the character offset
            of the final merge.
        is_bpe: Whether scores are merge priorities rather than log probabilities.
        first_byte_id: The id of byte 0; the other byte ids follow consecutively.
        surfaces: The bytes that each id decodes to.
        unknown_surface: The text of the unknown piece.
        cuts: Safe split points by byte pair: true if the second byte starts a character and no piece contains the pair.
    """

    serialized: bytes
    table: pa.Table
    is_bpe: bool
    first_byte_id: int
    surfaces: list[bytes]
    unknown_surface: str
    cuts: np.ndarray

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Split each text at boundaries that no piece can span, so that its words can be encoded independently."""
        texts = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), SPACE_MARKER, " "
        )
        data, offsets = flatten_bytes(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
            )
        )
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = self.cuts.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return split_at_boundaries(data, offsets, is_boundary)


def _simulate_bpe_merges(
    piece: str, scores: dict[str, float]
) -> dict[int, float] | None:
    """Run BPE on an isolated piece. Return scores by boundary in merge order, or None if it cannot fully merge."""
    boundaries = list(range(len(piece) + 1))
    merge_scores = {}
    while len(boundaries) > 2:
        candidates = [
            (-scores[piece[start:end]], boundary)
            for start, boundary, end in zip(boundaries, boundaries[1:], boundaries[2:])
            if piece[start:end] in scores
        ]
        if not candidates:
            return None
        rank, boundary = min(candidates)
        if merge_scores and -rank > min(merge_scores.values()):
            raise ValueError(
                f"the piece {piece!r} ranks above one of its parts, which BPE training never produces"
            )
        merge_scores[boundary] = -rank
        boundaries.remove(boundary)
    return merge_scores


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Detect BPE by trying n-best encoding, which only unigram models support. The library does not expose the type."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True
    return False


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a model file on the driver. Raises ``ValueError`` if the model is lossy."""
    serialized = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=serialized)
    first_byte_id = processor.piece_to_id("<0x00>")
    probe = " A\u0301  \ufb01\t\n"
    if not processor.is_byte(first_byte_id) or processor.normalize(
        probe
    ) != f" {probe}".replace(" ", SPACE_MARKER):
        raise ValueError(
            "only models with byte fallback that do not normalise the text are supported"
        )

    surfaces, piece_to_id = [], {}
    for piece_id in range(processor.vocab_size()):
        if processor.is_byte(piece_id):
            surfaces.append(bytes([piece_id - first_byte_id]))
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces.append(processor.decode([piece_id]).encode())
        else:
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            surfaces.append(piece.encode())
            if not processor.is_unused(piece_id):
                piece_to_id[piece] = piece_id

    is_bpe = _is_bpe(processor)
    scores = {
        piece: processor.get_score(piece_id) for piece, piece_id in piece_to_id.items()
    }
    rows = [
        (
            piece,
            piece_id,
            scores[piece],
            next(reversed(merges), 0),
            [merges[boundary] for boundary in sorted(merges)],
        )
        for piece, piece_id in piece_to_id.items()
        if (merges := _simulate_bpe_merges(piece, scores) if is_bpe else {}) is not None
    ]
    table = pa.Table.from_struct_array(pa.array(rows, _PIECE))
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for byte_pair in {
        byte_pair for piece in piece_to_id for byte_pair in pairwise(piece.encode())
    }:
        can_split[byte_pair] = False
    return PieceModel(
        serialized,
        table,
        is_bpe,
        first_byte_id,
        surfaces,
        processor.decode([processor.unk_id()]),
        can_split,
    )

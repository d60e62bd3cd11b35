"""SentencePiece encoding and decoding with a streaming Viterbi search.

A text is cut into pieces of the vocabulary so that the sum of the pieces'
scores is largest. The search goes through the text once and looks back no
further than the longest piece. Whenever all paths that can still win run
through one boundary, the ids up to it are final and their back pointers are
dropped, so a text of any length needs little memory.

Where no piece of the vocabulary can cross a boundary, as before a space that
follows a letter, all paths meet by necessity. The parts between such
boundaries are searched on their own, and the ids of frequent parts are kept.

Spaces are written as the marker character, and one is put in front of the
text. Characters outside the vocabulary, and the marker itself where a text has
it, become the pieces of their UTF-8 bytes. Decoding thus restores every text
exactly. Texts are not normalised. Equal sums go to the longer last piece.

Defined results: a null text has null ids and decodes to null; an empty one has
no ids and decodes to an empty text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import Memo

MARK = "▁"
#: How much worse than the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0


@dataclass
class Vocabulary:
    """Pieces with ids and scores, and the ids of single bytes."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    longest: int = field(init=False)
    worst: float = field(init=False)
    parts: str = field(init=False)

    def __post_init__(self):
        self.longest = max(map(len, self.pieces), default=1)
        self.worst = min((s for _, s in self.pieces.values()), default=0.0) - UNKNOWN_PENALTY
        alone = "".join(c for c in "\n\r\t" if not any(c in p and len(p) > 1 for p in self.pieces))
        inner = any(MARK in p.lstrip(MARK) for p in self.pieces)
        self.parts = "(?s).+" if inner else f"[{alone}]|{MARK}*[^{MARK}{alone}]+|{MARK}+" if alone else f"{MARK}*[^{MARK}]+|{MARK}+"


def load(path: str) -> Vocabulary:
    """Read a SentencePiece model file with byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(model.is_byte(i) for i in byte_ids):
        raise ValueError(f"{path} has no byte pieces, so texts could not be restored")
    return Vocabulary({model.id_to_piece(i): (i, model.get_score(i)) for i in size
                       if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}, byte_ids)


class Encoder:
    """Encodes texts to 32-bit ids, remembering frequent parts."""

    def __init__(self, vocabulary: Vocabulary):
        from ahocorasick import Automaton

        self.vocabulary = vocabulary
        self.ends = Automaton()  # yields the pieces that end at each character, longest first
        for piece, (number, score) in vocabulary.pieces.items():
            self.ends.add_word(piece, (len(piece), score, number))
        self.ends.make_automaton()
        self.parts = re.compile(vocabulary.parts)
        self.mark = array("i", [vocabulary.byte_ids[b] for b in MARK.encode()]).tobytes()
        self.memo = Memo(lambda part: array("i", self.search(part)).tobytes(), 150_000)

    def __call__(self, text: str) -> bytes:
        self.memo.trim()
        if not text:
            return b""
        encode = self.memo.__getitem__
        pieces = (" " + text).split(MARK)  # markers of the text itself become bytes
        return self.mark.join(b"".join(map(encode, self.parts.findall(p.replace(" ", MARK)))) for p in pieces)

    def search(self, text: str) -> list[int]:
        """Ids of the best segmentation of a text in which spaces are markers.

        The lists hold, for each boundary from ``done`` on, the best score of a
        path to it, the boundary before it on that path, and the piece between.
        """
        longest, worst = self.vocabulary.longest, self.vocabulary.worst
        scores, before, between = [0.0], [0], [None]
        ids: list[int] = []
        done, check = 0, 4 * longest
        for last, (length, gain, piece) in self.ends.iter(text):
            end = last + 1 - done
            while len(scores) <= end:  # the next boundary, at first reached by a character without a piece
                if len(scores) > check:
                    meeting = self._meeting(before, longest)
                    ids += self._trace(text, before, between, done, meeting)
                    del scores[:meeting], between[:meeting]
                    before = [b - meeting for b in before[meeting:]]
                    done, end = done + meeting, end - meeting
                    check = len(scores) + 4 * longest
                scores.append(scores[-1] + worst)
                before.append(len(scores) - 2)
                between.append(None)
            score = scores[end - length] + gain
            if score > scores[end]:
                scores[end], before[end], between[end] = score, end - length, piece
        ids += self._trace(text, before, between, done, len(scores) - 1)
        return ids + [self.vocabulary.byte_ids[b] for b in text[done + len(scores) - 1:].encode()]

    @staticmethod
    def _meeting(before: list[int], longest: int) -> int:
        """The last boundary that every path still open runs through.

        The next piece can start at any of the last ``longest`` boundaries.
        """
        ends = set(range(len(before) - longest, len(before)))
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(before[last])
        return ends.pop()

    def _trace(self, text: str, before: list, between: list, done: int, end: int) -> list[int]:
        ids: list[int] = []
        while end > 0:
            start, piece = before[end], between[end]
            ids += [piece] if piece is not None else [self.vocabulary.byte_ids[b] for b in reversed(text[done + start:done + end].encode())]
            end = start
        return ids[::-1]


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Array of piece ids of a text."""
    @F.arrow_udf("array<int>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            ids, ends = bytearray(), [0]  # one growing buffer, as the ids take several times the texts' memory
            for t in texts:
                ids += encoder(t.as_py() or "")
                ends.append(len(ids) // 4)
            missing = np.append(texts.is_null().to_numpy(zero_copy_only=False), False)
            offsets = pa.array(np.array(ends, np.int32), mask=missing)
            values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(ids)])
            yield pa.ListArray.from_arrays(offsets, values)

    return coded(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of an array of piece ids."""
    table = {i: p.replace(MARK, " ").encode() for p, (i, _) in vocabulary.pieces.items()}
    table |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for coded in batches:
            values, offsets = coded.values.to_numpy(zero_copy_only=False), coded.offsets.to_numpy(zero_copy_only=False)
            yield pa.array([b"".join(map(table.__getitem__, values[a:b].tolist())).decode("utf-8", "replace")[1:] if ok else None
                            for a, b, ok in zip(offsets, offsets[1:], coded.is_valid().to_pylist())], pa.string())

    return texts(ids)

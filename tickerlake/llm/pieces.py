"""Encodes text as the pieces of a SentencePiece vocabulary, and decodes it again.

An Aho-Corasick automaton over all pieces reads a word once. At each position it
gives every piece that ends there, following its output links, and each of them
may improve the best score of a segmentation up to that position (Viterbi). No
piece spans two words, so words are encoded one by one, and short
ones are remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

#: Encoded words that each Python worker remembers, and their greatest length: text without spaces is one long word.
REMEMBERED, REMEMBERED_CHARS = 300_000, 32
_SPACE = "▁"
_NORMAL, _UNKNOWN, _BYTE = 1, 2, 6
#: Subtracted from the lowest score for a character that no piece covers.
_PENALTY = 10.0
_NONE = float("-inf")
#: (characters, piece) of a step that spells one character in bytes
_SPELL = (1, -1)


class Pieces:
    """A vocabulary with scores. Characters outside of it are spelled in bytes."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only vocabularies that leave the text as it is can be decoded exactly")
        self.prefix = _SPACE if proto.normalizer_spec.add_dummy_prefix else ""
        self.pieces = [p.piece for p in proto.pieces]
        self.shown = [p.replace(_SPACE, " ") for p in self.pieces]
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        if len(self.bytes) < 256:
            raise ValueError("the vocabulary has no pieces for single bytes")
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.automaton, normal = ahocorasick.Automaton(), [(i, p) for i, p in enumerate(proto.pieces) if p.type == _NORMAL]
        self.scores = {i: p.score for i, p in normal}
        for i, p in normal:
            self.automaton.add_word(p.piece, (p.score, (len(p.piece), i)))
        self.automaton.make_automaton()
        self.lowest = min(self.scores.values(), default=0.0) - _PENALTY
        # A word is cut off before each space mark; runs of marks stay whole, as pieces of several exist.
        crossing = [p.piece for _, p in normal if _SPACE in p.piece.lstrip(_SPACE)]
        if crossing:
            raise ValueError(f"pieces span words: {crossing[:3]}")
        self.words = re.compile(f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+")
        self.remembered = lru_cache(REMEMBERED)(self._word)

    def _word(self, text: str) -> tuple[int, ...]:
        """The ids of the segmentation with the highest sum of scores; of equal ones, the last step that is longest."""
        best = [0.0] + [_NONE] * len(text)
        step: list[tuple[int, int]] = [_SPELL] * (len(text) + 1)
        for last, (score, piece) in self.automaton.iter(text):
            last += 1
            total = best[last - piece[0]] + score
            if total > best[last]:
                best[last], step[last] = total, piece
        if _NONE in best:
            self._with_unknown(text, best, step)
        ids: list[int] = []
        at = len(text)
        while at:
            length, i = step[at]
            ids.extend([i] if i >= 0 else [self.bytes[b] for b in reversed(text[at - 1].encode())])
            at -= length
        return tuple(reversed(ids))

    def _with_unknown(self, text: str, best: list[float], step: list[tuple[int, int]]) -> None:
        """Segments a text in which no piece covers some characters; each of those costs more than any piece."""
        best[1:], step[1:], done = [_NONE] * len(text), [_SPELL] * len(text), 0
        for last, (score, piece) in [*self.automaton.iter(text), (len(text), (_NONE, _SPELL))]:
            while done < last:
                done += 1
                if best[done] == _NONE:
                    best[done] = best[done - 1] + self.lowest
            if last < len(text) and best[last + 1 - piece[0]] + score > best[last + 1]:
                best[last + 1], step[last + 1] = best[last + 1 - piece[0]] + score, piece

    def encode(self, text: str) -> list[int]:
        """The ids of the whole text; an empty text has none."""
        ids: list[int] = []
        if text:
            for word in self.words.findall((self.prefix + text).replace(" ", _SPACE)):
                ids += self.remembered(word) if len(word) <= REMEMBERED_CHARS else self._word(word)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded. Space marks of the text itself become spaces."""
        if self.byte_of.keys().isdisjoint(ids):
            return "".join(map(self.shown.__getitem__, ids))[len(self.prefix) if ids else 0 :]
        parts = [bytes([self.byte_of[i]]) if i in self.byte_of else self.pieces[i].encode() for i in ids]
        return b"".join(parts).decode(errors="replace").replace(_SPACE, " ")[len(self.prefix) if ids else 0 :]


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Encodes every text of ``docs`` (doc_id, text) and decodes it again.

    Returns doc_id, ids, n_tokens and exact, whether decoding gives back the
    text. It does unless the text itself holds U+2581, the mark for a space.
    Null text is empty and has no ids. An empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(sent.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                texts = [t or "" for t in batch.column("text")[at : at + 500].to_pylist()]
                ids = [pieces.encode(t) for t in texts]
                exact = [pieces.decode(i) == t for i, t in zip(ids, texts, strict=True)]
                arrays = [batch.column("doc_id")[at : at + 500], pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int64()), pa.array(exact)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "ids", "n_tokens", "exact"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, ids array<int>, n_tokens long, exact boolean")

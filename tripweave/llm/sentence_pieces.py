"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds all pieces of a vocabulary.  One pass over the text reports, at each position,
every piece that ends there.  In a unigram vocabulary each of them may improve the best score up to
that position; the best path back gives the pieces.  Characters outside the vocabulary become byte
pieces.

In a BPE vocabulary scores are merge ranks: neighbours merge, best rank first, until none can.  A
sequence of pieces is the result of merging exactly if every two neighbours in it are what merging
their joint text gives.  So of the pieces that end at a position, only one fits the piece before it,
and one pass finds the merged pieces without merging the text.

Pieces with the space mark inside are rare; when a vocabulary has none, words are independent and
each distinct word is encoded once per Python worker.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import functions as F

SPACE = "▁"
#: Stands for a space mark that the text itself contains; no piece holds this character.
LITERAL_MARK = "﷐"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 250_000
CACHED_PAIRS = 250_000

_built: dict[int, "PieceCoder"] = {}
#: Latin letters, for telling words from the marks after them.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces with scores, the ids of the 256 byte pieces, and whether scores are merge ranks (BPE)."""

    pieces: tuple[tuple[str, int, float], ...]
    byte_ids: tuple[int, ...]
    ranked: bool = False

    @classmethod
    def from_model(cls, model_file: str) -> PieceVocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = tuple((model.id_to_piece(i), i, model.get_score(i)) for i in ids
                      if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)))
        ranked = all(score.is_integer() for _, _, score in plain)  # log-probabilities are not whole numbers
        return cls(plain, tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256)), ranked)


@dataclass
class PieceCoder:
    """Encoder and decoder for one vocabulary."""

    vocabulary: PieceVocabulary
    _known: dict[str, bytes] = field(default_factory=dict)
    _fits: dict[tuple[int, int], bool] = field(default_factory=dict)
    _split: dict[str, tuple[str, str] | None] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, number, score in self.vocabulary.pieces:
            self._automaton.add_word(piece, (len(piece), number, score))
        self._automaton.make_automaton()
        self._ranks = {piece: -score for piece, _, score in self.vocabulary.pieces}
        self._unknown = min((s for _, _, s in self.vocabulary.pieces), default=0.0) - UNKNOWN_PENALTY
        self._bytes_of = {number: piece.replace(SPACE, " ").encode() for piece, number, _ in self.vocabulary.pieces}
        self._bytes_of |= {number: bytes([b]) for b, number in enumerate(self.vocabulary.byte_ids)}
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _, _ in self.vocabulary.pieces)
        # a word and a mark after it that no piece joins are coded apart, so that fewer words are new
        marks = "".join(m for m in ".,;:!?" if not any(re.search(f"[{LETTERS}]{re.escape(m)}", p) for p, _, _ in self.vocabulary.pieces))
        word = f"{SPACE}*[{LETTERS}]+(?=[{marks}])|" if marks and self.vocabulary.ranked else ""
        self._parts = re.compile("(?s).+" if crossing else f"{word}{SPACE}*[^{SPACE}]+|{SPACE}+")

    def best_path(self, text: str) -> list[int]:
        """Piece ids with the highest total score for marked text."""
        best, back = [0.0] * (len(text) + 1), [(1, -1)] * (len(text) + 1)
        filled = 0
        for end, (length, number, score) in self._automaton.iter(text):
            while filled <= end:
                filled += 1
                best[filled] = best[filled - 1] + self._unknown
            if (total := best[end + 1 - length] + score) > best[end + 1]:
                best[end + 1], back[end + 1] = total, (length, number)
        path, at = [], len(text)
        while at:
            length, number = back[at]
            if number < 0:
                char = text[at - 1].replace(LITERAL_MARK, SPACE)
                path.extend(self.vocabulary.byte_ids[b] for b in reversed(char.encode()))
            else:
                path.append(number)
            at -= length
        return path[::-1]

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge completes a piece; null if merging its characters ends otherwise."""
        if piece not in self._split:
            parts, halves = list(piece), None
            while len(parts) > 1:
                pairs = [(self._ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._ranks]
                if not pairs:
                    halves = None
                    break
                _, i = min(pairs)
                halves = parts[i], parts[i + 1]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self._split[piece] = halves
        return self._split[piece]

    def _fit(self, left: str, right: str) -> bool:
        """Whether merging the joint text gives these two pieces.

        Takes their merges back, the latest first, and looks for a merge across the border that
        would have come before.
        """
        limit = float("inf")
        while True:
            if self._ranks.get(left + right, limit) < limit:
                return False
            rank_left = self._ranks[left] if len(left) > 1 else -1.0
            rank_right = self._ranks[right] if len(right) > 1 else -1.0
            if rank_left == rank_right == -1.0:
                return True
            if rank_left > rank_right:
                limit, left = rank_left, self._halves(left)[1]
            else:  # among equal ranks the leftmost merges first
                limit, right = rank_right + 0.5, self._halves(right)[0]

    def merged(self, text: str) -> list[int]:
        """Piece ids that merging by rank gives for marked text."""
        fits, size = self._fits, len(text)
        last, lengths = [-1] * (size + 1), [1] * (size + 1)  # the last piece of the text up to each position
        for end, (length, number, _) in self._automaton.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            start = end - length
            pair = last[start], number
            if start == 0 or pair[0] < 0 or (fit := fits.get(pair)) is None:
                piece, before = text[start:end], text[start - lengths[start]:start] if start else ""
                fit = (length == 1 or self._halves(piece) is not None) and (not before or self._fit(before, piece))
                if before and pair[0] >= 0:
                    fits[pair] = fit
            if fit:
                last[end], lengths[end] = number, length
        path, at = [], size
        while at:
            if last[at] < 0:
                char = text[at - 1].replace(LITERAL_MARK, SPACE)
                path.extend(self.vocabulary.byte_ids[b] for b in reversed(char.encode()))
            else:
                path.append(last[at])
            at -= lengths[at]
        return path[::-1]

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit numbers; empty for null or empty text."""
        if not text:
            return b""
        marked = SPACE + text.replace(SPACE, LITERAL_MARK).replace(" ", SPACE)
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        if len(self._fits) > CACHED_PAIRS:
            self._fits.clear()
        found, pieces_of = [], self.merged if self.vocabulary.ranked else self.best_path
        for part in self._parts.findall(marked):
            if (ids := self._known.get(part)) is None:
                ids = self._known[part] = np.array(pieces_of(part), "<u4").tobytes()
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: bytes | None) -> str:
        """The text that :meth:`encode` was given."""
        return b"".join(map(self._bytes_of.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())).decode()[1:]


def _coder(vocabulary: PieceVocabulary) -> PieceCoder:
    key = hash(vocabulary)
    if key not in _built:
        _built[key] = PieceCoder(vocabulary)
    return _built[key]


def encode_pieces(text: F.Column, vocabulary: PieceVocabulary) -> F.Column:
    """Binary column with the piece ids of a whole text, four bytes each."""

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        coder = _coder(vocabulary)
        return pd.Series([coder.encode(t) for t in texts], dtype="object")

    # otherwise a query that also decodes the ids would encode each text twice
    return encoded.asNondeterministic()(text)


def encode_checked(text: F.Column, vocabulary: PieceVocabulary) -> F.Column:
    """Struct of the piece ids (``ids``) and whether decoding them gives the text again (``restored``).

    Needs one Python worker and one automaton for each core, where encoding and then decoding needs two.
    """

    @F.pandas_udf("ids binary, restored boolean")
    def checked(texts: pd.Series) -> pd.DataFrame:
        coder, ids, restored = _coder(vocabulary), [], []
        for given in texts:
            ids.append(coder.encode(given))
            restored.append(coder.decode(ids[-1]) == (given or ""))
        return pd.DataFrame({"ids": ids, "restored": restored})

    # otherwise a query that takes both fields would encode each text twice
    return checked.asNondeterministic()(text)


def decode_pieces(ids: F.Column, vocabulary: PieceVocabulary) -> F.Column:
    """String column with the text that the piece ids stand for."""

    @F.pandas_udf("string")
    def decoded(rows: pd.Series) -> pd.Series:
        coder = _coder(vocabulary)
        return pd.Series([coder.decode(r) for r in rows], dtype="object")

    return decoded(ids)

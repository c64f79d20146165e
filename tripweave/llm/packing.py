"""Packing documents into fixed-length token sequences by cutting-stock column generation.

Documents longer than a sequence are cut into full sequences and a rest.  Packing the rests with
few sequences is the cutting-stock problem: a pattern says how many pieces of each size class
share a sequence, and a linear program over patterns covers the length histogram.  Its columns
are generated on demand, each the best knapsack filling at the current prices.

The histogram has at most ``SIZES`` classes whatever the corpus holds, so solving it on the driver
costs the same for a thousand documents as for a trillion.  Spark counts the histogram, ranks the
pieces within their class and looks up each rank's place.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
import unicodedata
import zlib
from functools import cached_property
from operator import itemgetter
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F

from tripweave.llm.frames import settled
from tripweave.session import cut_lineage

SEQUENCE_TOKENS = 2048
SIZES = 256
END_OF_TEXT = 1
#: Ranks within a class are counted in this many parts, so that no class is sorted by one task.
PARTS = 1024
#: Characters of a text that is coded at once; more only in a text without spaces.
BLOCK_CHARS = 1 << 18

_encoders: dict[str, _TextEncoder] = {}

#: Texts of these characters alone take the fast way.  Their lower-case forms are among them, too.
_UNUSUAL = re.compile("[^\t-\r -~\u00a0-\u012f\u0131-\u017f]")
_END = 0x7F
_SPACE, _LETTER, _NUMBER, _OTHER, _MARK = range(5)
#: How far a character beyond ASCII moves if a piece ends with it: its first byte grows by 0x10.
_MOVED = 0x400


def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per character: its kind, and the character that stands for it at the end of a piece."""
    kinds, ended = np.full(0x180, _OTHER, np.uint8), np.arange(0x180, dtype=np.uint32)
    for code in range(0x180):
        char = chr(code)
        group = unicodedata.category(char)[0]
        kinds[code] = _SPACE if char.isspace() else {"L": _LETTER, "N": _NUMBER}.get(group, _OTHER)
        if code > _END:
            ended[code] += _MOVED
        elif char.islower():
            ended[code] = ord(char.upper())
        elif char in string.punctuation:
            ended[code] = string.punctuation.index(char)
    kinds[_END] = _MARK
    return kinds, ended


_KINDS, _ENDED = _character_tables()


def _with_marked_ends(text: str) -> str:
    """Lower-case text without spaces, in which the last character of every piece is replaced.

    Pieces are runs of letters, single digits, runs of other characters, and endings such as 's or 're.
    """
    codes = np.frombuffer((text.lower() + "  ").encode("utf-32-le"), "<u4")
    kinds = _KINDS[codes]
    ends = (kinds != np.append(kinds[1:], _SPACE)) | (kinds == _NUMBER)
    marks = np.flatnonzero(codes == ord("'"))
    marks = marks[(marks == 0) | (kinds[marks - 1] != _OTHER)]
    first, second = codes[marks + 1], codes[marks + 2]
    short = np.isin(first, [ord(c) for c in "stmd"])
    long = np.zeros_like(short)
    for a, b in ("re", "ve", "ll"):
        long |= (first == ord(a)) & (second == ord(b))
    ends[marks[short | long]] = False
    ends[marks[short] + 1] = True
    ends[marks[long] + 2] = True
    return np.where(ends, _ENDED[codes], codes)[kinds != _SPACE].astype("<u4").tobytes().decode("utf-32-le")


def _token_bytes(token: str, of_character: dict[str, int]) -> tuple[bytes, bool]:
    ended = token.endswith("</w>")
    return bytes(of_character[c] for c in token.removesuffix("</w>")), ended


class _TextEncoder:
    """Token ids of whole texts, for lower-casing byte-pair tokenizers whose pieces end in ``</w>``.

    Pairs are merged by tiktoken, which knows no ends of pieces.  Texts are therefore rewritten so that
    a last character differs from the same one elsewhere, and the vocabulary likewise.  Texts with
    characters beyond Latin letters go to the tokenizer itself.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        vocabulary = json.loads(definition)["model"]["vocab"]
        shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
        hidden = [b for b in range(256) if b not in shown]
        of_character = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
        ranks: dict[bytes, int] = {bytes([_END]): 0}
        ids, last = [END_OF_TEXT], {}
        for token, number in sorted(vocabulary.items(), key=itemgetter(1)):
            raw, ended = _token_bytes(token, of_character)
            if ended and len(raw) == 1:
                last[raw[0]] = number
            for key in self._spellings(raw, ended):
                ranks[key] = len(ids)
                ids.append(number)
        self._ids = np.array(ids, "<u4")
        # a character's last byte alone ends a piece if the byte before it is a moved one
        self._moved = np.zeros(len(ids), bool)
        self._loose = np.zeros(len(ids), "<u4")
        for key, rank in ranks.items():
            self._moved[rank] = 0xD2 <= key[-1] <= 0xD5
            if len(key) == 1 and 0x80 <= key[0] < 0xC0:
                self._loose[rank] = last[key[0]]
        final = r"A-Z0-9\x00-\x1f\x7f\x{480}-\x{57f}"
        self._merger = tiktoken.Encoding("pieces", pat_str=f"[^{final}]*[{final}]", mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _tokenizer(self):
        """The tokenizer itself, loaded only if a text needs it."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self._definition)

    @staticmethod
    def _spellings(raw: bytes, ended: bool) -> list[bytes]:
        """How a token's bytes are written in rewritten texts."""
        if ended and raw[-1] < 0x80:
            return [raw[:-1] + bytes([_ENDED[raw[-1]]])] if raw[-1] != _END and not raw[-1:].isupper() and raw[-1] > 0x20 else []
        if ended:
            return [raw[:-2] + bytes([raw[-2] + 0x10, raw[-1]])] if len(raw) > 1 and 0xC2 <= raw[-2] <= 0xC5 else []
        if any(b < 0x21 or b == _END or 0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0xD2 <= b <= 0xD5 for b in raw):
            return []
        return [raw, raw[:-1] + bytes([raw[-1] + 0x10])] if 0xC2 <= raw[-1] <= 0xC5 else [raw]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Per text, its ids and the end mark as little-endian unsigned 32-bit numbers."""
        unusual = {i: text for i, text in enumerate(texts) if text and _UNUSUAL.search(text)}
        joined = "".join(("" if i in unusual else text or "") + chr(_END) for i, text in enumerate(texts))
        found, start = [], 0
        while start < len(joined):
            cut = joined.rfind(" ", start, start + BLOCK_CHARS) if len(joined) - start > BLOCK_CHARS else len(joined)
            cut = cut if cut > start else joined.find(" ", start + 1)
            stop = cut if cut > 0 else len(joined)
            found.append(np.array(self._merger.encode_ordinary(_with_marked_ends(joined[start:stop])), np.uint32))
            start = stop
        ranks = np.concatenate(found)
        ids = self._ids[ranks]
        loose = 1 + np.flatnonzero((self._loose[ranks[1:]] > 0) & self._moved[ranks[:-1]])
        ids[loose] = self._loose[ranks[loose]]
        ends = np.flatnonzero(ranks == 0) + 1
        coded = [ids[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)]
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for i, text in unusual.items():
            coded[i] = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() + end
        return coded


def _encoder(definition: str) -> _TextEncoder:
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = _TextEncoder(definition)
    return _encoders[key]


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """Each document's ids cut into pieces of at most one sequence: start, length, ids_crc32, doc_tokens.

    ``with_ids`` adds the piece's token ids as a binary column of unsigned 32-bit numbers.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    width = 4 * SEQUENCE_TOKENS

    @F.pandas_udf("doc_tokens long, crcs array<long>, ids array<binary>")
    def tokenised(texts: pd.Series) -> pd.DataFrame:
        rows = []
        encoder = _encoder(definition)
        for i in range(0, len(texts), 256):
            for ids in encoder.encode(texts.iloc[i:i + 256].tolist()):
                cut = [ids[j:j + width] for j in range(0, len(ids), width)]
                rows.append((len(ids) // 4, [zlib.crc32(c) for c in cut], cut if with_ids else []))
        return pd.DataFrame(rows, columns=["doc_tokens", "crcs", "ids"])

    rows = docs.select(F.col(id_col).alias("row_id"), tokenised(F.col(text_col)).alias("t"))
    # every text has a piece; a plain explode would have texts tokenised once more, to filter out those without
    pieces = rows.select("row_id", "t", F.posexplode_outer("t.crcs").alias("nth", "crc"))
    start = (F.col("nth") * SEQUENCE_TOKENS).cast("long")
    kept = [F.get("t.ids", "nth").alias("ids")] if with_ids else []
    return pieces.select(F.col("row_id").alias(id_col), start.alias("start"),
                         F.least(F.lit(SEQUENCE_TOKENS), F.col("t.doc_tokens") - start).cast("long").alias("length"),
                         F.col("crc").alias("ids_crc32"), F.col("t.doc_tokens").alias("doc_tokens"), *kept)


def _best_filling(prices: np.ndarray) -> tuple[np.ndarray, float]:
    """Knapsack over one sequence: how many pieces of each class give the highest total price."""
    sizes = np.arange(1, SIZES + 1)
    value, choice = np.zeros(SIZES + 1), np.zeros(SIZES + 1, int)
    for room in range(1, SIZES + 1):
        totals = prices[:room] + value[room - sizes[:room]]
        choice[room] = best = int(totals.argmax())
        value[room] = totals[best]
    filling, room = np.zeros(SIZES), SIZES
    while room > 0:
        filling[choice[room]] += prices[choice[room]] > 0  # a piece without a price is room left free
        room -= choice[room] + 1
    return filling, float(value[SIZES])


def _linear_program(demand: np.ndarray, gap: float = 1e-3, most_turns: int = 2_000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per row) and how often to use each, fractions allowed, to cover ``demand``.

    Stops when the value is within ``gap`` of the bound that the last prices prove; any earlier
    stop would still cover the demand, with a little more padding.
    """
    present = np.flatnonzero(demand)
    basis = np.diag((SIZES // (present + 1)).astype(float))
    need = demand[present] * (1 + 1e-7 * np.arange(1, len(present) + 1))  # no ties, so no cycling
    inverse = np.diag(1 / basis.diagonal())  # kept up to date by one row exchange a turn
    for _ in range(most_turns):
        uses = np.einsum("ij,j->i", inverse, need).clip(0)
        prices = np.zeros(SIZES)
        prices[present] = inverse.sum(axis=0).clip(0)
        filling, value = _best_filling(prices)
        if value <= 1 + gap:
            break
        step = np.einsum("ij,j->i", inverse, filling[present])
        ratios = np.where(step > 1e-9, uses / np.where(step > 1e-9, step, 1), np.inf)
        leaves = int(ratios.argmin())
        basis[:, leaves] = filling[present]
        row = inverse[leaves] / step[leaves]
        inverse = inverse - np.outer(step, row)
        inverse[leaves] = row
    patterns = np.zeros((len(present), SIZES), int)
    patterns[:, present] = np.rint(basis.T)
    return patterns, uses


def packing_plan(counts: dict[int, int]) -> list[tuple[tuple[int, ...], int]]:
    """(pieces per size class, number of sequences) that hold every counted piece exactly once.

    The program's solution is rounded down; what is left fills further sequences with its own
    patterns while they fit, then largest piece first.
    """
    left = np.zeros(SIZES, np.int64)
    for size, n in counts.items():
        left[size - 1] = n
    if not left.any():
        return []
    patterns, uses = _linear_program(left)
    plan = []
    whole = np.floor(uses + 1e-9).astype(np.int64)
    for i in np.argsort(whole - uses):
        shape = patterns[i]
        used = shape > 0
        times = int(min(whole[i] + 1, (left[used] // shape[used]).min())) if used.any() else 0
        if times:
            plan.append((tuple(shape.tolist()), times))
            left -= shape * times
    while left.any():
        shape, room = np.zeros(SIZES, np.int64), SIZES
        while room and (fits := np.flatnonzero(left[:room])).size:
            size = int(fits[-1])
            n = min(int(left[size]), room // (size + 1))
            shape[size] += n
            left[size] -= n
            room -= n * (size + 1)
        used = shape > 0
        more = int((left[used] // shape[used]).min())
        left -= shape * more
        plan.append((tuple(shape.tolist()), 1 + more))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """Where each run of ranks in a size class goes: first sequence and position in it."""
    rows, ranked, sequence = [], [0] * SIZES, 0
    for shape, times in plan:
        slot = 0
        for size, pieces in enumerate(shape):
            for _ in range(pieces):
                rows.append(((size + 1) << 44 | ranked[size], ranked[size], sequence, slot))
                ranked[size] += times
                slot += 1
        sequence += times
    return pd.DataFrame(rows, columns=["key", "from_rank", "sequence", "slot"], dtype="int64").sort_values("key")


def pack_pieces(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Give every piece (id, start, length, ...) its ``sequence_id`` and ``offset`` there."""
    grain = SEQUENCE_TOKENS // SIZES
    sized = pieces.withColumn("size_class", F.ceil(F.col("length") / grain).cast("int")).withColumn(
        "part", F.pmod(F.xxhash64(id_col, "start"), F.lit(PARTS)))
    parts = cut_lineage(sized.groupBy("size_class", "part").count())
    counts = {r["size_class"]: r["n"] for r in parts.groupBy("size_class").agg(F.sum("count").alias("n")).collect()}
    places = _places(packing_plan(counts))

    @F.pandas_udf("sequence_id long, slot long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys = size.to_numpy("int64") << 44 | rank.to_numpy("int64")
        row = places.iloc[places["key"].searchsorted(keys, side="right") - 1]
        return pd.DataFrame({"sequence_id": row["sequence"].to_numpy() + rank.to_numpy() - row["from_rank"].to_numpy(),
                             "slot": row["slot"].to_numpy()})

    earlier = Window.partitionBy("size_class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = settled(parts.select("size_class", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("size_class", "part").orderBy(id_col, "start")
    ranked = sized.withColumn("nth", F.row_number().over(within) - 1).join(before, ["size_class", "part"])
    placed = ranked.withColumn("at", place("size_class", F.col("nth") + F.col("before")))
    filled = Window.partitionBy("at.sequence_id").orderBy("at.slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*pieces.columns, F.col("at.sequence_id").alias("sequence_id"),
                         F.coalesce(F.sum("length").over(filled), F.lit(0)).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   with_ids: bool = False) -> DataFrame:
    """Tokenise whole documents and pack them into sequences of at most 2,048 tokens.

    Returns a row per piece: id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset``.  Null and empty texts hold only the end mark; an id on
    several rows is packed once for each; an empty table gives an empty result.
    """
    return pack_pieces(cut_lineage(token_pieces(docs, tokenizer_file, id_col, text_col, with_ids)), id_col)

"""Ids of a merge-based piece model, and texts from ids.

The model joins neighbouring pieces, those with the best score first, until
none can be joined. The same pieces are found here without joining any: from left
to right, take the longest piece that stays apart from the one before it, and go
back where none does. Two neighbours stay apart if joining their characters
afresh gives the same two pieces. A position that once had no way on never has
one, as the pieces before it are always the same, so a bit per position
keeps the search linear.
"""

from __future__ import annotations

import os
from array import array
from heapq import heapify, heappop, heappush

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: What the model writes for a blank.
BLANK = "▁"
#: Entries of a cache, which starts afresh when full, and the longest word that is remembered.
CACHE_ENTRIES = 1_000_000
CACHED_CHARS = 64


def default_model() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceEncoder:
    """Encodes texts as the model at ``path`` does, and decodes ids.

    The model must fall back to bytes, leave text as it is but for blanks, and
    have blanks only at the start of a piece or in pieces of nothing else. Each
    word with the blank before it can then be encoded by itself.
    """

    def __init__(self, path: str) -> None:
        self.model = model = SentencePieceProcessor(model_file=path)
        normal = {i: model.id_to_piece(i) for i in range(len(model))
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        self.ids = {piece: i for i, piece in normal.items()}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if (any(BLANK in p.lstrip(BLANK) or p.startswith(BLANK * 2) and p.strip(BLANK) for p in self.ids)
                or not all(map(model.is_byte, self.bytes)) or model.normalize(" Ａ  a ") != BLANK * 2 + "Ａ" + BLANK * 2 + "a" + BLANK):
            raise ValueError(f"{path} does not split at blanks, change nothing else and fall back to bytes")
        self.pieces = ahocorasick.Automaton()
        for piece in self.ids:
            self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        self.apart: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def joined(self, text: str) -> list[str]:
        """Pieces of ``text`` by joining: the best score first, and the leftmost of equal ones."""
        parts: list[str] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))

        def offer(i: int) -> list[tuple[float, int, str]]:
            both = parts[i] + parts[after[i]] if i >= 0 and after[i] < len(parts) else ""
            return [(-self.scores[both], i, both)] if both in self.scores else []

        open_pairs = [pair for i in range(len(parts)) for pair in offer(i)]
        heapify(open_pairs)
        while open_pairs:
            _, i, both = heappop(open_pairs)
            j = after[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != both:
                continue  # one of them has been joined to another since
            parts[i], parts[j], after[i] = both, "", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for pair in offer(before[i]) + offer(i):
                heappush(open_pairs, pair)
        return [p for p in parts if p]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces are what joining gives; ``left`` is empty at the start."""
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) > CACHE_ENTRIES:
                self.apart.clear()
            known = self.apart[left, right] = self.joined(left + right) == [p for p in (left, right) if p]
        return known

    def split(self, word: str) -> list[str]:
        """The pieces of ``word``; characters without a piece stand alone."""
        # Pieces by where they start, the longest last. A single character is always possible.
        options: list[list[str]] = [[c] for c in word]
        for end, piece in self.pieces.iter(word):
            if len(piece) > 1:
                options[end - len(piece) + 1].append(piece)
        failed = bytearray(len(word) // 8 + 1)
        found: list[str] = []
        at = 0
        while at < len(word):
            last = found[-1] if found else ""
            while options[at]:
                piece = options[at].pop()
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and self.stay_apart(last, piece):
                    found.append(piece)
                    at = end
                    break
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(found.pop())
        return found

    def _to_ids(self, pieces: list[str]) -> bytes:
        ids = array("I")
        for piece in pieces:
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.bytes[b] for b in piece.encode())
        return ids.tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word that has up to one blank before it, or of blanks."""
        ids = self.words.get(word)
        if ids is None:
            # Pieces of blanks have equal scores, which only joining puts in order.
            ids = self._to_ids(self.joined(word) if word[-1:] == BLANK else self.split(word))
            if len(word) <= CACHED_CHARS:
                if len(self.words) > CACHE_ENTRIES:
                    self.words.clear()
                self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of the whole text between those of begin and end, as little-endian unsigned 32-bit integers."""
        out = [array("I", [self.model.bos_id()]).tobytes()]
        blanks = 0
        single = self._word(BLANK)
        # The model puts a blank before each text that isn't empty.
        for word in text.replace(BLANK, " ").split(" ") if text else ():
            if not word:
                blanks += 1
                continue
            ids = self.words.get(BLANK + word) or self._word(BLANK + word)
            if blanks:
                # A blank that its word doesn't take joins those before it.
                alone = ids.startswith(single)
                out.append(self._word(BLANK * (blanks + alone)))
                ids = ids[len(single):] if alone else ids
                blanks = 0
            out.append(ids)
        if blanks:
            out.append(self._word(BLANK * blanks))
        out.append(array("I", [self.model.eos_id()]).tobytes())
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ids in the same format."""
        return self.model.decode(array("I", ids).tolist())


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """One encoder per file and Python process, so that its caches serve all tasks."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def piece_ids(text: Column, model: str) -> Column:
    """Ids of each whole ``text`` with begin and end, as little-endian unsigned 32-bit integers. NULL counts as empty."""
    @F.pandas_udf("binary")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(encoder(model).encode)

    return run(F.coalesce(text, F.lit("")))


def piece_text(ids: Column, model: str) -> Column:
    """The text of ids that ``piece_ids`` gave."""
    @F.pandas_udf("string")
    def run(encoded: pd.Series) -> pd.Series:
        return encoded.map(encoder(model).decode)

    return run(ids)


def document_piece_ids(spark: SparkSession, path: str) -> DataFrame:
    """Number and digest of each document's ids below ``path``, and the digest of the text they decode to."""
    model = default_model()
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", piece_ids(F.col("text"), model).alias("ids"))
    return docs.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(piece_text(F.col("ids"), model), 256).alias("decoded_sha256"))

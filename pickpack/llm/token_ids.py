"""Token ids of texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array

import regex
from tokenizers import Tokenizer

#: Entries of the word cache; it starts afresh when full, which costs time only.
CACHE_WORDS = 1_000_000
#: Letters whose lower case and composition don't depend on their neighbours.
SIMPLE_END = "ɐ"
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_PROBES = ("Hello", "it's", "l'été,", "42%", "(GRÖẞE)!", "naïve...", "x²", "we'll-go", "ª1")


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> str:
    """The letter that byte-level vocabularies write for each byte: printable
    Latin-1 characters stand for themselves, other bytes for those from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class TextEncoder(dict):
    """Encodes texts word by word and remembers the ids of words seen before.

    The tokenizer must treat the parts between blanks on their own, as
    word-level vocabularies with dropped white space do. Ids come as
    little-endian unsigned 32-bit integers. The mapping itself holds the ids
    of each part; a missing one is encoded on first use.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = str.maketrans(dict(enumerate(_byte_letters())))
        self.direct = all(self._pieces(p) == self._by_tokenizer(p) for p in _PROBES)

    def encode(self, text: str) -> bytes:
        """Ids of the whole text."""
        if len(self) > CACHE_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, chunk: str) -> bytes:
        # Control characters are ids of their own, which the pattern above doesn't know.
        if self.direct and chunk.isprintable() and chunk and max(chunk) < SIMPLE_END and "<|" not in chunk:
            ids = self._pieces(chunk)
        else:
            ids = self._by_tokenizer(chunk)
        self[chunk] = ids
        return ids

    def _by_tokenizer(self, chunk: str) -> bytes:
        return array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()

    def _pieces(self, chunk: str) -> bytes:
        chunk = chunk.lower()
        if chunk.isalpha():
            return self._word(chunk)
        if chunk[:-1].isalpha() and chunk[-1] in ".,;:!?":
            return self._word(chunk[:-1]) + self._word(chunk[-1])
        return b"".join(map(self._word, _PIECES.findall(chunk)))

    def _word(self, word: str) -> bytes:
        ids = self.get(word)
        if ids is None:
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
            self[word] = ids
        return ids


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """One encoder per file and Python process, so that its cache serves all tasks."""
    if path not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[path] = TextEncoder(path)
    return _encoders[path]

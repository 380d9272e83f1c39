"""Token ids of whole texts by a byte-level BPE tokenizer file, fast enough for whole corpora."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: White space as the tokenizer's pre-tokenizer knows it.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
#: Pieces that the pre-tokenizer never joins: it cuts before the last white-space
#: character of a run that a word follows, and after every word.
PIECES = re.compile(rf"{_SPACE}?{_OTHER}+|{_SPACE}+(?!{_OTHER})")
#: Most words: letters or digits, then punctuation, which the pre-tokenizer cuts apart.
#: Apostrophes are left out, since it joins some of them with letters.
_WORD = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+|[0-9]+)([!-&(-/:-@\[-`{-~]*)")
_STARTS_BLANK = re.compile(rf"\n?+{_SPACE}|\n?$")
#: Byte-level vocabularies spell each byte as a printable character.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_UNPRINTABLE = [b for b in range(256) if b not in _PRINTABLE]
_SPELLING = [chr(256 + _UNPRINTABLE.index(b)) if b in _UNPRINTABLE else chr(b) for b in range(256)]
REMEMBERED_PIECES = 1_000_000


def tokenizer_file(path: str | None = None) -> str:
    """The given file, or ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shared_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file's text (a few MB), for :func:`text_encoder` inside tasks."""
    with open(tokenizer_file(path), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def id_type(vocabulary: int) -> str:
    """The smallest unsigned type that holds all ids."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


class Pieces(dict):
    """The packed ids of distinct pieces, each encoded when first met."""

    def __init__(self, tokenizer: Tokenizer, code: str):
        super().__init__()
        self.tokenizer, self.code = tokenizer, code

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = array(self.code, self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        return ids


def spelled(part: str) -> str:
    """The text's bytes as the vocabulary spells them."""
    return "".join(map(_SPELLING.__getitem__, part.encode()))


class Unbroken(dict):
    """The same for what the pre-tokenizer cannot cut: only the merges are run."""

    def __init__(self, tokenizer: Tokenizer, code: str):
        super().__init__()
        self.merge, self.code = tokenizer.model.tokenize, code

    def __missing__(self, part: str) -> bytes:
        ids = self[part] = self.merged(spelled(part))
        return ids

    def merged(self, spelled: str) -> bytes:
        return array(self.code, [t.id for t in self.merge(spelled)]).tobytes()

    def word(self, letters: str) -> bytes:
        """The ids of a space and ``letters``, which are not remembered here."""
        return self.merged(_SPELLING[32] + (letters if letters.isascii() else spelled(letters)))


class SpacedPieces(dict):
    """The same for what follows a single space; None where the cut may be wrong."""

    def __init__(self, pieces: Pieces, unbroken: Unbroken):
        super().__init__()
        self.pieces, self.unbroken = pieces, unbroken

    def __missing__(self, rest: str) -> bytes | None:
        if word := _WORD.fullmatch(rest):
            letters, marks = word.groups()
            ids = self[letters] + self.unbroken[marks] if marks else self.unbroken.word(letters)
        elif _STARTS_BLANK.match(rest):
            ids = None
        elif rest[0] == "\n":
            line = _WORD.fullmatch(rest, 1)
            ids = self.pieces["\n"] + (self.unbroken[line[1]] + self.unbroken[line[2]] if line else self.pieces[rest[1:]])
        else:
            ids = self.pieces[" " + rest]
        self[rest] = ids
        return ids


class TextEncoder:
    """Encodes texts piece by piece and remembers the ids of each distinct piece.

    Texts repeat most of their words, so the tokenizer sees each piece about once. The
    ids equal those of encoding the whole text without adding special tokens. Special
    tokens named in a text get their own ids, so such a text is encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.type = id_type(tokenizer.get_vocab_size())
        self.code = code = "H" if self.type == "<u2" else "I"
        self.pieces, self.unbroken = Pieces(tokenizer, code), Unbroken(tokenizer, code)
        self.spaced = SpacedPieces(self.pieces, self.unbroken)

    def encode(self, text: str) -> bytes:
        """The text's ids, packed as :attr:`type`."""
        for known in (self.pieces, self.spaced, self.unbroken):
            if len(known) > REMEMBERED_PIECES:
                known.clear()
        if any(name in text for name in self.special):
            return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = text.replace("\n", " \n").split(" ")
        if first and not first[0].isspace():
            try:
                return self.pieces[first] + b"".join(map(self.spaced.__getitem__, rest))
            except TypeError:  # a run of white space, which the pattern cuts rightly
                pass
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of a tokenizer file's text, whose memory all tasks of a Python process share."""
    return TextEncoder(definition)


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())

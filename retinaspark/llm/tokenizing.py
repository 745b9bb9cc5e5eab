"""Token ids of whole texts, with every distinct word encoded once per worker."""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from functools import cache

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tiktoken import Encoding
from tokenizers import Tokenizer

#: Memory that a worker spends on words it has met (bytes), what each takes beside
#: its letters and its value, and the longest word worth remembering.
KNOWN_BYTES = 64 << 20
ENTRY_BYTES = 200
LONG_WORD = 64

#: Words of ASCII and Latin-1 letters, and how a lower-case one splits before byte-pair merging.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")

#: Separators to ``str.split`` that tokenizers count as ordinary characters.
_NOT_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")

#: How byte-level tokenizers split a text before they merge.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Mixes all kinds of characters, to see whether a tokenizer encodes words apart.
_SAMPLE = "It's  a\n«TÊST», n° 12 (x_y) \t\n z "

_shared: dict[tuple[type, bytes], "Memory"] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship_file(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file's bytes (a few MB, whatever the corpus) for every executor."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself where printable, else the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def pack_ids(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class Memory(dict):
    """What a worker knows about the words it has met, forgotten when it takes up too much memory."""

    def __init__(self):
        super().__init__()
        self.used = 0

    @classmethod
    def shared(cls, model: bytes):
        """The worker's instance for this vocabulary, with the words it already knows."""
        key = cls, hashlib.sha1(model).digest()
        if key not in _shared:
            _shared[key] = cls(model)
        return _shared[key]

    def remember(self, word: str, value, size: int = 0) -> None:
        if len(word) > LONG_WORD:
            return
        self.used += ENTRY_BYTES + len(word) + size
        if self.used > KNOWN_BYTES:
            self.clear()
            self.used = 0
        self[word] = value


class WordEncoder(Memory):
    """Encodes texts with a lower-casing word tokenizer that drops white space, so words encode apart.

    Ids are those the tokenizer gives the whole text without special tokens.
    They come as little-endian unsigned 32-bit integers in one ``bytes``. A plain
    word goes straight to the tokenizer's merge model, any other through all of
    its steps.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(model)
        self.merges = self.tokenizer.model
        self.letters = _byte_letters()
        self.special = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        if self.encode(_SAMPLE) != self.whole(_SAMPLE):
            raise ValueError("this tokenizer doesn't encode words apart")

    def __missing__(self, word: str) -> bytes:
        ids = self.encode_word(word)
        self.remember(word, ids, len(ids))
        return ids

    def encode_word(self, word: str) -> bytes:
        if not _PLAIN.fullmatch(word) or any(t in word for t in self.special):
            return self.whole(word)
        parts = _PARTS.findall(word.lower())
        return self.merge(word) if parts == [word] else b"".join([self[p] for p in parts])

    def merge(self, word: str) -> bytes:
        letters = word if word.isascii() else "".join([self.letters[b] for b in word.encode()])
        return pack_ids([t.id for t in self.merges.tokenize(letters)])

    def whole(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        if any(c in text for c in _NOT_SPACE):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


class ByteEncoder:
    """Encodes texts with a byte-level tokenizer, by its ranks: ids equal those of ``tokenizers``.

    Names of special tokens inside a text become those tokens, as they do there.
    """

    def __init__(self, model: bytes):
        tokenizer = Tokenizer.from_buffer(model)
        byte = {letter: b for b, letter in _byte_letters().items()}
        ranks = {bytes(byte[c] for c in token): i for token, i in tokenizer.get_vocab(with_added_tokens=False).items()}
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.ranked = Encoding("ranks", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=special)
        if self.encode(_SAMPLE) != pack_ids(tokenizer.encode(_SAMPLE, add_special_tokens=False).ids):
            raise ValueError("this tokenizer doesn't merge by rank")

    @classmethod
    @cache
    def shared(cls, model: bytes) -> "ByteEncoder":
        """The worker's encoder for this vocabulary."""
        return cls(model)

    def encode(self, text: str) -> bytes:
        return self.ranked.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

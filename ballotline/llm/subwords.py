"""Token ids by a public tokenizer, with the ids of frequent words remembered.

Texts are cut at single spaces, where neither supported vocabulary merges
across, and each distinct piece is encoded once for as long as it is
remembered.  Pieces are made of words, line breaks and trailing signs, so that a
word is encoded once wherever it stands.  Texts where such a cut could change the
ids (a space amid other white space, or a special token) are encoded whole.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

# A space between two other white-space characters belongs to their run.
INNER_SPACE = re.compile(r"\s \s")
# A line break that is not between two visible characters belongs to a longer run or an edge.
WIDE_BREAK = re.compile(r"\s\n|\n\s|\A\n|\n\Z")
# Marks that always form a token of their own after a letter.
MARKS = frozenset(".,;:!?)")
# Signs that the split patterns keep together, and apart from the letters before them.
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
REMEMBERED = 500_000
# Words with signs are remembered up to this length, where they come often; longer ones are put together again.
SHORT = 8


def byte_alphabet() -> dict[int, str]:
    """Byte value -> the printable character that stands for it in byte-level vocabularies.

    Printable bytes stand for themselves; the others follow in order from code
    point 256.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def trim(known: dict, most: int) -> None:
    """Forget the later half of a full memory; frequent words came early."""
    if len(known) > most:
        for key in list(islice(known, most // 2, None)):
            del known[key]


class Pieces(dict):
    """Piece of text -> its ids as little-endian unsigned 32-bit integers.

    ``prefix`` stands before each piece; ``bare`` are the pieces without one, by default these.
    """

    alphabet = byte_alphabet()

    def __init__(self, tokenizer: Tokenizer, prefix: str, bare: Pieces | None = None):
        super().__init__()
        self.tokenizer, self.model, self.prefix = tokenizer, tokenizer.model, prefix
        self.coded_prefix = self.coded(prefix)
        self.bare = self if bare is None else bare
        self.id_bytes = [i.to_bytes(4, "little") for i in range(1 + max(tokenizer.get_vocab().values()))]

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha():
            found = self.one_word(piece)
        elif self.stays_letters(word := piece.rstrip(SIGNS)):
            found = self[word] + self.bare[piece[len(word):]]
            if len(piece) > SHORT:
                return found
        elif "\n" in piece and not WIDE_BREAK.search(piece):
            first, *lines = piece.split("\n")
            return self[first] + b"".join([self.bare["\n"] + self.bare[line] for line in lines])
        else:
            found = self.whole(self.prefix + piece)
        if len(piece) <= 64:
            self[piece] = found
        return found

    def stays_letters(self, word: str) -> bool:
        """Whether a word is all letters, also in the vocabulary's lower case, which can add marks."""
        if word.isascii() or self.tokenizer.normalizer is None:
            return word.isalpha()
        return word.isalpha() and self.tokenizer.normalizer.normalize_str(word).isalpha()

    def coded(self, text: str) -> str:
        """A text in the characters that stand for its bytes."""
        return text.encode().decode("latin-1").translate(self.alphabet)

    def one_word(self, word: str) -> bytes:
        """Ids of letters only, which the vocabulary's split pattern keeps together."""
        plain = word
        if self.tokenizer.normalizer is not None:
            word = word.lower() if word.isascii() else self.tokenizer.normalizer.normalize_str(word)
            if not word.isalpha():  # lower case can add marks, which split the word
                return self.whole(self.prefix + plain)
        coded = self.coded_prefix + (word if word.isascii() else self.coded(word))
        return b"".join([self.id_bytes[t.id] for t in self.model.tokenize(coded)])

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()


class SubwordEncoder:
    """Encodes texts exactly as the tokenizer's own ``encode`` does.

    A space either belongs to the word after it (byte-level vocabularies) or
    is dropped (vocabularies with word ends).
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spaces_count = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.first = Pieces(self.tokenizer, "")
        self.rest = Pieces(self.tokenizer, " ", self.first) if self.spaces_count else self.first

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if self.spaces_count and (
            any(s in text for s in self.special) or INNER_SPACE.search(text)
        ):
            return self.first.whole(text)
        trim(self.first, REMEMBERED)
        trim(self.rest, REMEMBERED)
        head, *tail = text.split(" ")
        return self.first[head] + b"".join(map(self.rest.__getitem__, tail))


@lru_cache(maxsize=1)
def subword_encoder(tokenizer_json: str) -> SubwordEncoder:
    """One encoder for all tasks of a Python worker, so that it learns each word once."""
    return SubwordEncoder(tokenizer_json)


def forget_words() -> None:
    """Free what a Python worker remembers for encoding, before work that needs the memory."""
    subword_encoder.cache_clear()

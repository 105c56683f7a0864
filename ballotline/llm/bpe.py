"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word there is exactly one token that its encoding can
end with.  An automaton over the vocabulary finds all tokens that end at each
position (longest first, along its suffix links); of these, the one that can
follow the last token of the prefix before it is stored.  Following the stored
tokens back from the end of the word gives the same ids as merging pairs in
order, in time linear in the text.

Two tokens can stand side by side exactly if no merge across their border
would have come before the merges that built them.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ballotline.llm.common import id_and_text, map_batches
from ballotline.llm.subwords import INNER_SPACE, MARKS, byte_alphabet, trim

# How the byte-level vocabularies cut text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
REMEMBERED = 500_000
NO_LIMIT = 1 << 30
START = -1


class PrefixCodec:
    """Encoder and decoder for one byte-level vocabulary."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.alphabet = byte_alphabet()
        to_byte = {c: b for b, c in self.alphabet.items()}
        vocab = spec["model"]["vocab"]
        self.bytes_of = {i: bytes(to_byte[c] for c in token) for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self.rank, self.halves, self.merges = {}, {}, {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            whole = vocab[left + right]
            self.rank[whole] = rank
            self.halves[whole] = (vocab[left], vocab[right])
            self.merges[vocab[left], vocab[right]] = rank
        self.automaton = ahocorasick.Automaton()
        for token, i in vocab.items():
            self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()
        self.special_text = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.fit: dict[tuple[int, int], bool] = {}
        self.first, self.rest = Remembered(self, ""), Remembered(self, " ")

    def can_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side.

        Undo the later of the merges at the border, again and again.  If the
        two parts then at the border could have merged before that one did,
        they would have.  At equal rank the leftmost pair goes first.
        """
        limit = NO_LIMIT
        while True:
            if self.merges.get((left, right), NO_LIMIT) < limit:
                return False
            made_left, made_right = self.rank.get(left, -1), self.rank.get(right, -1)
            if made_left > made_right:
                limit, left = made_left, self.halves[left][1]
            elif made_right >= 0:
                limit, right = made_right + 1, self.halves[right][0]
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word of the split pattern."""
        coded = word.encode().decode("latin-1").translate(self.alphabet)
        last: list[tuple[int, int] | None] = [None] * (len(coded) + 1)
        last[0] = (START, 0)
        fit = self.fit
        for end, token in self.automaton.iter(coded):
            if last[end + 1] is None and (before := last[end + 1 - token[1]]) is not None:
                pair = (before[0], token[0])
                good = before[0] == START or fit.get(pair)
                if good is None:
                    good = fit[pair] = self.can_follow(*pair)
                if good:
                    last[end + 1] = token
        ids, at = [], len(coded)
        while at:
            token = last[at]
            ids.append(token[0])
            at -= token[1]
        return ids[::-1]

    def encode_plain(self, text: str) -> list[int]:
        """Ids of a text without special tokens."""
        return [i for word in WORDS.findall(text) for i in self.encode_word(word)]

    def encode(self, text: str) -> list[int]:
        """Ids of any text; the strings of special tokens become their ids."""
        if self.special_text.search(text):
            ids, at = [], 0
            for found in self.special_text.finditer(text):
                ids += self.encode_plain(text[at : found.start()])
                ids.append(self.special[found[0]])
                at = found.end()
            return ids + self.encode_plain(text[at:])
        if INNER_SPACE.search(text):
            return self.encode_plain(text)
        head, *tail = text.split(" ")
        return [*self.first[head], *chain.from_iterable(map(self.rest.__getitem__, tail))]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def forget(self) -> None:
        """Keep the memory of a long task bounded; called between batches."""
        for known in (self.first, self.rest, self.fit):
            trim(known, REMEMBERED)


class Remembered(dict):
    """Piece of text between spaces -> its ids."""

    def __init__(self, codec: PrefixCodec, prefix: str):
        super().__init__()
        self.codec, self.prefix = codec, prefix

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if piece.isalpha():
            ids = tuple(self.codec.encode_word(self.prefix + piece))
        elif piece and piece[-1] in MARKS and piece[:-1].isalpha():
            ids = (*self[piece[:-1]], *self.codec.encode_word(piece[-1]))
        else:
            ids = tuple(self.codec.encode_plain(self.prefix + piece))
        if len(piece) <= 64:
            self[piece] = ids
        return ids


@lru_cache(maxsize=1)
def prefix_codec(tokenizer_json: str) -> PrefixCodec:
    """One codec for all tasks of a Python worker, so that it learns each word once."""
    return PrefixCodec(tokenizer_json)


def encode_and_decode(
    docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text, decode the ids again, and return both.

    Columns: ``doc_id``, ``ids`` (array of int) and ``decoded``.  One row per
    input row, repeated rows included.  A null or empty text has no ids and
    decodes to an empty text.  Texts of any length are encoded whole.
    """

    def make():
        codec = prefix_codec(tokenizer_json)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = [codec.encode(text) for text in batch.column("text").to_pylist()]
            decoded = [codec.decode(x) for x in ids]
            codec.forget()
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                ["doc_id", "ids", "decoded"],
            )

        return work

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, make, f"doc_id {kind}, ids array<int>, decoded string")

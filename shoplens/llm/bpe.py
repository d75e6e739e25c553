"""Exact byte-pair encoding in linear time, and decoding by an offset table.

Instead of merging pairs by rank again and again, the encoder walks each
pre-token once. An Aho-Corasick automaton over the vocabulary gives the longest
token that starts at each byte. A token may follow another only if merging
their joined bytes would give just these two; if not, the next shorter token is
tried, and when none is left the walk steps back. The first full walk is the
encoding that rank-ordered merging gives. Pre-tokens repeat, so each worker
remembers a bounded number of their encodings.

Special tokens in a text become their ids, as the tokenizer file marks them.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shoplens.llm.corpus import map_texts

# How a byte-level tokenizer cuts text before merging.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Chunks whose ids a worker remembers, and the longest of them: text without spaces is one long chunk that never repeats.
REMEMBERED = 200_000
LONGEST = 48


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def spelled_vocabulary(spec: dict) -> dict[bytes, int]:
    """Ids by the bytes of their tokens, without special tokens."""
    letters = byte_letters()
    return {bytes(letters[c] for c in token): number for token, number in spec["model"]["vocab"].items()}


class Decoder:
    """Turns ids into text by one table of all token bytes and their offsets."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        pieces = {number: token for token, number in spelled_vocabulary(spec).items()}
        pieces |= {token["id"]: token["content"].encode() for token in spec.get("added_tokens", [])}
        ordered = [pieces.get(number, b"") for number in range(max(pieces) + 1)]
        self.blob = np.frombuffer(b"".join(ordered), dtype=np.uint8)
        self.lengths = np.array([len(piece) for piece in ordered])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of the tokens; bytes that form no character become U+FFFD."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ids) or not ends[-1]:
            return b""
        joined = self.blob[np.arange(ends[-1]) + np.repeat(self.starts[ids] - ends + lengths, lengths)].tobytes()
        return joined.decode("utf-8", "replace").encode()


class Encoder:
    """Exact byte-pair encoder made from the text of a byte-level ``tokenizer.json``."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        self.ids = spelled_vocabulary(spec)
        self.special = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
        self.size = max(self.ids.values()) + 1
        letters = byte_letters()
        # For each pair that merges its rank, and for each merged token its parts and its own rank; single bytes rank -1.
        self.rank, self.parts, self.made = {}, {}, dict.fromkeys(self.ids.values(), -1)
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = (bytes(map(letters.__getitem__, part)) for part in
                           (pair.split(" ") if isinstance(pair, str) else pair))
            pair, whole = (self.ids[left], self.ids[right]), self.ids[left + right]
            self.rank[pair] = rank
            if whole not in self.parts:
                self.parts[whole], self.made[whole] = pair, rank
        self.automaton = ahocorasick.Automaton()
        for token, number in self.ids.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), number))
        self.automaton.make_automaton()
        self.split = regex.compile(PRE_TOKENS).findall
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        # For each token the longest shorter token that it starts with, -1 for single bytes.
        self.lengths, self.shorter = [0] * self.size, [-1] * self.size
        for token, number in self.ids.items():
            self.lengths[number] = len(token)
            self.shorter[number] = next((self.ids[token[:n]] for n in range(len(token) - 1, 0, -1)
                                         if token[:n] in self.ids), -1)
        self.wide_gap = regex.compile(r"^ | \s|\s | $").search
        # Words come again and again, so the latest ones used are remembered.
        self.encode_again = lru_cache(REMEMBERED)(self.encode_chunk)
        self.encode_spaced = lru_cache(REMEMBERED)(lambda chunk: self.encode_chunk(" " + chunk))
        self.pairs: dict[int, bool] = {}

    def follows(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives exactly these two.

        Both tokens are taken apart again along their seam, the later merge
        first. If a pair that meets at the seam would have merged before the
        merge just undone, merging would have crossed the seam. Of equal ranks
        the one further left merges first, so undoing the right token leaves
        room for a seam pair of the same rank, undoing the left one does not.
        """
        rank, made, parts = self.rank, self.made, self.parts
        limit = len(rank)
        while True:
            if rank.get((left, right), limit) < limit:
                return False
            of_left, of_right = made[left], made[right]
            if of_left > of_right:
                limit, left = of_left, parts[left][1]
            elif of_right >= 0:
                limit, right = of_right + 1, parts[right][0]
            else:
                return True

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one pre-token."""
        longest = [-1] * len(word)
        for end, (length, token) in self.automaton.iter(word.decode("latin-1")):
            longest[end + 1 - length] = token  # ends only grow, so the longest comes last
        lengths, shorter, pairs, size = self.lengths, self.shorter, self.pairs, self.size
        path: list[int] = []
        closed: set[int] = set()
        at, token, last = 0, longest[0], len(word)
        while True:
            end = at + lengths[token]
            fits = end not in closed
            if fits and path:
                pair = path[-1] * size + token
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self.follows(path[-1], token)
            if fits:
                path.append(token)
                if end == last:
                    return path
                at, token = end, longest[end]
                continue
            token = shorter[token]
            while token < 0:  # nothing fits here: step back over the last token and shorten it
                closed.add(at)
                token = path.pop()
                at -= lengths[token]
                token = shorter[token]

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of a piece of text that starts and ends where pre-tokens do, as little-endian 32-bit numbers."""
        return array("I", [token for word in self.split(chunk) for token in self.encode_word(word.encode())]).tobytes()

    def encode_plain(self, text: str) -> bytes:
        """Ids of a text in which special tokens are read as ordinary text.

        A pre-token always starts at a space between two characters that are not
        white space, so texts are cut there and repeated chunks looked up.
        """
        if len(self.pairs) > REMEMBERED:
            self.pairs.clear()
        if self.wide_gap(text):
            chunks = self.split(text)
            if len(max(chunks, key=len, default="")) > LONGEST:
                return b"".join(self.encode_again(chunk) if len(chunk) <= LONGEST else self.encode_chunk(chunk) for chunk in chunks)
            return b"".join(map(self.encode_again, chunks))
        chunks = text.split(" ")
        if len(max(chunks, key=len)) > LONGEST:
            return b"".join((self.encode_again if len(chunk) <= LONGEST else self.encode_chunk)(" " * (i > 0) + chunk)
                            for i, chunk in enumerate(chunks))
        start, *chunks = chunks
        return self.encode_again(start) + b"".join(map(self.encode_spaced, chunks))

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian 32-bit numbers."""
        if not any(token in text for token in self.special):
            return self.encode_plain(text)
        return b"".join(self.special[part].to_bytes(4, "little") if i % 2 else self.encode_plain(part)
                        for i, part in enumerate(self.cut.split(text)))


# A worker's tables outlive its tasks, as building them takes a moment.
@lru_cache(1)
def encoder(spec: str) -> Encoder:
    return Encoder(spec)


@lru_cache(1)
def decoder(spec: str) -> Decoder:
    return Decoder(spec)


def read_spec(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer: str, keys: tuple[str, ...] = ("doc_id",), checked: bool = False) -> DataFrame:
    """The ``keys`` columns and ``token_ids`` of every whole text.

    ``token_ids`` is binary: little-endian unsigned 32-bit numbers, as training
    loaders map them into memory; four bytes a token, none for NULL and empty
    texts. ``tokenizer`` is the path of a byte-level ``tokenizer.json`` on the
    driver, which sends its content (a few MB) to the workers once. If
    ``checked``, the ids are decoded again and ``decodes`` says whether they give
    the text.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer))

    def make():
        encode = encoder(spec.value).encode
        decode = decoder(spec.value).decode if checked else None

        def work(texts: list[bytes]) -> list[pa.Array]:
            found = [encode(text.decode("utf-8", "replace")) for text in texts]
            same = [[decode(np.frombuffer(ids, dtype="<u4")) == text for ids, text in zip(found, texts)]] if checked else []
            return [pa.array(found, pa.binary()), *(pa.array(column, pa.bool_()) for column in same)]
        return work
    return map_texts(docs, "token_ids binary" + ", decodes boolean" * checked, make, keys)


def decode_documents(tokens: DataFrame, tokenizer: str, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` columns and ``text``, decoded from ``token_ids`` as :func:`encode_documents` writes them."""
    spec = tokens.sparkSession.sparkContext.broadcast(read_spec(tokenizer))

    def make():
        decode = decoder(spec.value).decode
        return lambda rows: [pa.array([decode(np.frombuffer(ids, dtype="<u4")) for ids in rows], pa.binary()).cast(pa.string())]
    return map_texts(tokens, "text string", make, keys, text="token_ids")

"""Token counts by greedy longest match in linear time, without building the pieces.

A vocabulary becomes a trie in which every node also has a failure link: the
node for what remains once the longest pieces of its string are taken off, and
the number of pieces taken. A word is read byte by byte and never re-read; each
failure adds its number. The sum is what longest-match-first word-piece
tokenization gives.
"""

from __future__ import annotations

import json
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.bpe import read_spec, spelled_vocabulary
from shoplens.llm.corpus import map_texts

# Words whose counts a worker remembers, and the longest of them in bytes: text without spaces is one long word that never repeats.
REMEMBERED = 500_000
LONGEST = 48


class PieceCounter:
    """Counts the pieces of words.

    ``start`` is put before each word: pieces that may only begin a word carry
    it, all others may only continue one. A word that the vocabulary cannot
    cover is one unknown piece.
    """

    def __init__(self, pieces: set[bytes], start: bytes = b" "):
        self.start = start
        self.children: dict[int, int] = {}
        whole, parents = {0: False}, []
        for piece in sorted(pieces - {b""}):
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self.children:
                    self.children[key] = len(whole)
                    whole[len(whole)] = False
                    parents.append((key, len(piece)))
                node = self.children[key]
            whole[node] = True
        # Failure links and popped counts, nearer nodes first. -1: what remains can't be covered.
        self.link, self.popped = [-1] * len(whole), [0] * len(whole)
        depth = {0: 0}
        for key, _ in parents:
            depth[self.children[key]] = depth[key >> 8] + 1
        for key, _ in sorted(parents, key=lambda made: depth[self.children[made[0]]]):
            node, parent, byte = self.children[key], key >> 8, key & 255
            if whole[node]:
                self.link[node], self.popped[node] = 0, 1
                continue
            count, rest = self.popped[parent], self.link[parent]
            while rest >= 0 and rest << 8 | byte not in self.children:
                count, rest = count + self.popped[rest], self.link[rest]
            if rest >= 0:
                self.link[node], self.popped[node] = self.children[rest << 8 | byte], count
        self.memory: dict[bytes, int] = {}

    def count(self, word: bytes) -> int:
        """Pieces of one word; 1 if it is unknown."""
        children, link, popped = self.children, self.link, self.popped
        node = total = 0
        for byte in self.start + word:
            while (following := children.get(node << 8 | byte)) is None:
                total += popped[node]
                node = link[node]
                if node < 0:
                    return 1
            node = following
        while node:
            total += popped[node]
            node = link[node]
            if node < 0:
                return 1
        return total

    def count_all(self, words: list[bytes]) -> int:
        memory, total = self.memory, 0
        if len(max(words, key=len, default=b"")) > LONGEST:
            total = sum(self.count(word) for word in words if len(word) > LONGEST)
            words = [word for word in words if len(word) <= LONGEST]
        for word in set(words).difference(memory):
            memory[word] = self.count(word)
        total += sum(map(memory.__getitem__, words))
        if len(memory) > REMEMBERED:
            memory.clear()
        return total


@lru_cache(1)
def counter(spec: str) -> PieceCounter:
    """A counter over a byte-level ``tokenizer.json`` vocabulary, whose word-initial tokens begin with a space."""
    return PieceCounter(set(spelled_vocabulary(json.loads(spec))))


def count_pieces(docs: DataFrame, tokenizer: str, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` columns with ``n_words`` and ``n_pieces`` of every whole text; both 0 for NULL and empty texts."""
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer))

    def make():
        count = counter(spec.value).count_all

        def work(texts: list[bytes]) -> list[pa.Array]:
            words = [text.split() for text in texts]
            return [pa.array(list(map(len, words)), pa.int64()), pa.array(list(map(count, words)), pa.int64())]
        return work
    return map_texts(docs, "n_words bigint, n_pieces bigint", make, keys)

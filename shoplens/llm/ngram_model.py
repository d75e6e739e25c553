"""An interpolated modified Kneser-Ney n-gram model of any order, counted in Spark and read from memory-mapped files.

Words and n-grams are 64-bit hashes. Tasks count the n-grams of their texts and
deal them into shards by hash; a shard is as large as a fixed share of text
makes it, so more text means more shards. Each shard's task adds up the counts,
writes them into the shared folder as sorted arrays and hands on what the next
lower order needs: how many different words come before each shorter n-gram, and
how often each context is followed by anything. Nothing but a few totals per
order reaches the driver.

To score texts, a worker maps a shard's arrays into memory, looks up all hashes
of a batch that fall into it in ascending order, and goes on to the next shard.
"""

from __future__ import annotations

import io
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import store, utf8
from shoplens.session import run_folder

# Bytes of text whose n-grams share a shard; bytes of text scored at once; n-grams a task holds before it hands them over.
SHARD_BYTES, SCORED_BYTES, HELD_GRAMS = 16_000_000, 6_000_000, 3_000_000
# Bytes of text hashed at once, rounded up to a whole word.
HASHED_BYTES = 1_000_000
# The hashes of what comes before a text and after it.
BEGIN, END = np.uint64(1), np.uint64(2)
BASE = 0x9E3779B97F4A7C15
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
ROWS = "kind string, shard int, size bigint, grams binary, counts binary"


def spread(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data``, bytes that end in white space, and where each ends. A-Z count as a-z.

    All words are hashed at once: each is a difference of running sums of its
    letters times powers of an odd number, divided by the power at its start.
    """
    space = SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    powers = np.cumprod(np.full(len(data) + 1, BASE, dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * powers[:-1])])
    inverse = np.cumprod(np.full(len(data) + 1, pow(BASE, -1, 2**64), dtype=np.uint64))
    return spread((sums[ends] - sums[starts]) * inverse[starts]), ends


def token_stream(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts' words one after the other, each text after ``order - 1`` beginnings and before one end, and the words per text."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    hashes, ends, start = [], [], 0
    while start < len(joined):
        # Cut behind the next white space, so that no word is parted.
        stop = start + HASHED_BYTES
        step = 4096
        while stop < len(joined) and not SPACE[joined[stop - 1]]:
            ahead = np.flatnonzero(SPACE[joined[stop:stop + step]])
            stop, step = (stop + int(ahead[0]) + 1, step) if len(ahead) else (stop + step, 2 * step)
        found, at = word_hashes(joined[start:stop])
        hashes.append(found)
        ends.append(at + start)
        start = min(stop, len(joined))
    borders = np.cumsum([len(text) + 1 for text in texts])
    words = np.diff(np.searchsorted(np.concatenate(ends), borders), prepend=0)
    first = np.cumsum(words + order) - words - 1
    stream = np.full(words.sum() + order * len(texts), BEGIN, dtype=np.uint64)
    stream[np.repeat(first - np.cumsum(words) + words, words) + np.arange(words.sum())] = np.concatenate(hashes)
    stream[first + words] = END
    return stream, words


def windows(stream: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` tokens up to each word or end of a stream, as columns."""
    last = np.flatnonzero(stream != BEGIN)
    return np.stack([stream[last - back] for back in reversed(range(size))], axis=1)


def keys_of(grams: np.ndarray) -> np.ndarray:
    """One hash per n-gram; a single word is its own."""
    keys = grams[:, 0]
    for column in grams.T[1:]:
        keys = spread(keys * np.uint64(3) + column)
    return keys


def added_up(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different n-grams with their keys in ascending order and their summed rows of counts."""
    keys = keys_of(grams)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.array([], dtype=int)
    return keys[starts], grams[order[starts]], np.add.reduceat(counts[order], starts) if len(starts) else counts


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def packed(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values.T).tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int, columns: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size * columns * 8, "zstd", asbytes=True), dtype=np.int64).reshape(columns, size).T


def packed_grams(grams: np.ndarray) -> bytes:
    """N-grams, ascending by their first word, as their different words and every n-gram's places among these.

    Hashes hardly compress. Differences of sorted ones and places start with
    zeros, which do once the first bytes of all numbers stand together.
    """
    words, places = np.unique(grams, return_inverse=True)
    places = places.reshape(grams.shape).T.astype(np.uint32)
    places[0] = np.diff(places[0], prepend=np.uint32(0))
    numbers = np.diff(words, prepend=np.uint64(0)), places.ravel()
    data = b"".join(part.view(np.uint8).reshape(-1, part.itemsize).T.tobytes() for part in numbers)
    return len(words).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked_grams(data: bytes, size: int, columns: int) -> np.ndarray:
    count = int.from_bytes(data[:8], "little")
    found = np.frombuffer(pa.decompress(data[8:], 8 * count + 4 * size * columns, "zstd", asbytes=True), dtype=np.uint8)
    words, places = (np.ascontiguousarray(part.reshape(width, -1).T).view(kind).ravel()
                     for part, width, kind in ((found[:8 * count], 8, np.uint64), (found[8 * count:], 4, np.uint32)))
    places = places.reshape(columns, size).copy()
    places[0] = np.cumsum(places[0], dtype=np.uint32)
    return np.cumsum(words, dtype=np.uint64)[places].T


def dealt(kind: str, grams: np.ndarray, counts: np.ndarray, shards: int) -> Iterator[pa.RecordBatch]:
    """Counted n-grams as one row per shard."""
    keys, grams, counts = added_up(grams, counts)
    cuts = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
    for shard in np.flatnonzero(np.diff(cuts)):
        part = cuts[shard] + np.argsort(grams[cuts[shard]:cuts[shard + 1], 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array([kind]), pa.array([shard], pa.int32()), pa.array([len(part)]), pa.array([packed_grams(grams[part])]),
             pa.array([packed(counts[part])])], names=["kind", "shard", "size", "grams", "counts"])


def sliced(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts have about ``size`` bytes together; a longer text is a run of its own."""
    lengths = np.array([len(text) for text in utf8(batch.column(column))])
    groups = np.cumsum(lengths) // size
    cuts = np.flatnonzero(np.diff(groups, prepend=-1))
    for start, stop in zip(cuts, [*cuts[1:], len(lengths)]):
        yield batch.slice(start, stop - start)


def save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array into the shared folder, whole or not at all; a task that runs again replaces it by the same."""
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    buffer = io.BytesIO()
    np.save(buffer, values)
    unfinished = f"{path}/_{uuid.uuid4().hex}"
    with files.open_output_stream(unfinished) as out:
        out.write(buffer.getbuffer())
    files.move(unfinished, f"{path}/{name}.npy")


def mapped(folder: str, name: str) -> np.ndarray | None:
    """A saved array, mapped into memory, or None. From a remote store each worker machine fetches a file once."""
    files, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}.npy"
    try:
        if not isinstance(files, fs.LocalFileSystem):
            local = os.path.join(tempfile.gettempdir(), path.strip("/").replace("/", "-"))
            if not os.path.exists(local):
                unfinished = f"{local}-{uuid.uuid4().hex}"
                with files.open_input_stream(path) as source, open(unfinished, "wb") as out:
                    shutil.copyfileobj(source, out)
                os.replace(unfinished, local)
            path = local
        return np.load(path, mmap_mode="r")
    except FileNotFoundError:
        return None


@dataclass
class Model:
    """Where the arrays are, and per order the totals that smoothing needs.

    ``sizes`` has per kind of array its different entries, the sum of their
    counts, and how many entries have a count of 1, 2, 3 and 4.
    """

    folder: str
    order: int
    shards: int
    sizes: dict[str, list[int]]

    @property
    def trained_on(self) -> int:
        """Tokens of the texts that the model has counted."""
        return self.sizes.get("words", [0, 0])[1]

    def find(self, kind: str, keys: np.ndarray, columns: int = 1) -> np.ndarray:
        """The counts stored under ``keys``, 0 for unknown ones."""
        asked, back = np.unique(keys, return_inverse=True)
        found = np.zeros((len(asked), columns))
        cuts = np.searchsorted(shard_of(asked, self.shards), np.arange(self.shards + 1))
        for shard in np.flatnonzero(np.diff(cuts)):
            stored = mapped(self.folder, f"{kind}-{shard}-keys")
            if stored is None:
                continue
            part = asked[cuts[shard]:cuts[shard + 1]]
            at = np.minimum(np.searchsorted(stored, part), len(stored) - 1)
            hit = stored[at] == part
            found[cuts[shard]:cuts[shard + 1]][hit] = mapped(self.folder, f"{kind}-{shard}-counts")[at[hit]]
        return found[back]

    def discounts(self, size: int) -> np.ndarray:
        """What is taken off counts of 0, 1, 2 and more; halves where the text is too short to tell."""
        *_, n1, n2, n3, n4 = self.sizes.get(f"grams{size}", [0] * 6)
        if not (n1 and n2 and n3):
            return np.array([0, 0.5, 1.0, 1.5])
        share = n1 / (n1 + 2 * n2)
        found = np.array([0, 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3])
        return np.clip(found, [0, 0.01, 0.01, 0.01], [0, 0.99, 1.99, 2.99])

    def probabilities(self, stream: np.ndarray) -> np.ndarray:
        """The probability of each word and end of a stream after the words before it."""
        words, total, n1, n2, *_ = self.sizes.get("grams1", [0] * 6)
        chance = np.full(np.count_nonzero(stream != BEGIN), 1 / (words + 1))
        for size in range(1, self.order + 1):
            grams, taken = windows(stream, size), self.discounts(size)
            count = self.find(f"grams{size}", keys_of(grams))[:, 0]
            if size == 1:
                followed = np.array([[total, n1, n2, words - n1 - n2]], dtype=float)
            else:
                followed = self.find(f"contexts{size}", keys_of(grams[:, :-1]), 4)
            left = np.maximum(count - taken[np.minimum(count, 3).astype(int)], 0) + followed[:, 1:] @ taken[1:] * chance
            chance = np.where(followed[:, 0] > 0, left / np.maximum(followed[:, 0], 1), chance)
        return chance


def train(docs: DataFrame, order: int = 3, shard_bytes: int = SHARD_BYTES) -> Model:
    """Count the n-grams of all texts and write the model into the shared folder. NULL texts count as empty."""
    folder = run_folder(docs.sparkSession, "ngram-model")
    text = F.coalesce("text", F.lit(""))
    shards = 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // shard_bytes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def hand_over() -> Iterator[pa.RecordBatch]:
            grams = np.concatenate(held)
            held.clear()
            ones = np.ones((len(grams), 1), dtype=np.int64)
            yield from dealt("words", grams[:, -1:], ones, shards)
            yield from dealt(f"grams{order}", grams, ones, shards)

        for batch in batches:
            for part in sliced(batch, 0, SCORED_BYTES):
                held.append(windows(token_stream(utf8(part.column(0)), order)[0], order))
                if sum(map(len, held)) > HELD_GRAMS:
                    yield from hand_over()
        if held:
            yield from hand_over()

    def merge(table: pa.Table) -> pa.Table:
        kind, shard = table["kind"][0].as_py(), table["shard"][0].as_py()
        size = int(kind[5:]) if kind.startswith("grams") else 1
        columns = 4 if kind.startswith("contexts") else 1
        rows = [row for batch in table.select(["size", "grams", "counts"]).to_batches() for row in zip(*(c.to_pylist() for c in batch.columns))]
        keys, grams, counts = added_up(np.concatenate([unpacked_grams(grams, n, size) for n, grams, _ in rows]),
                                       np.concatenate([unpacked(counts, n, columns) for n, _, counts in rows]))
        save(folder, f"{kind}-{shard}-keys", keys)
        save(folder, f"{kind}-{shard}-counts", counts.astype(np.min_scalar_type(int(counts.max()))))
        many = counts[:, 0]
        sizes = np.array([[len(keys), many.sum(), *((many == n).sum() for n in (1, 2, 3, 4))]])
        made = [pa.RecordBatch.from_arrays([pa.array([f"sizes {kind}"]), pa.array([shard], pa.int32()), pa.array([1]), pa.array([b""], pa.binary()),
                                            pa.array([sizes.astype(np.int64).tobytes()])], names=table.column_names)]
        if size > 1:
            followed = np.stack([many, many == 1, many == 2, many > 2], axis=1).astype(np.int64)
            made += dealt(f"contexts{size}", keys_of(grams[:, :-1])[:, None], followed, shards)
            made += dealt(f"grams{size - 1}", grams[:, 1:], np.ones((len(keys), 1), dtype=np.int64), shards)
        return pa.Table.from_batches(made)

    sizes: dict[str, np.ndarray] = {}
    rows = docs.select(text.alias("text")).mapInArrow(count, ROWS)
    for _ in range(order):
        merged = store(rows.groupBy("kind", "shard").applyInArrow(merge, ROWS), "ngram-counts")
        for row in merged.where("kind LIKE 'sizes %'").select("kind", "counts").collect():
            kind = row["kind"].split(" ")[1]
            sizes[kind] = sizes.get(kind, 0) + np.frombuffer(row["counts"], dtype=np.int64)
        rows = merged.where("kind NOT LIKE 'sizes %'")
    return Model(folder, order, shards, {kind: values.tolist() for kind, values in sizes.items()})


def score_documents(docs: DataFrame, model: Model, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` columns with each text's ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Tokens are words between ASCII white space and one end. ``score`` is the
    model's log10 probability of the whole text; the perplexity is
    ``10 ** (-score / n_tokens)``. ``base_score`` is that of single words with
    half a count added to each, for comparison. A NULL text counts as empty.
    """
    words, total, *_ = model.sizes.get("words", [0, 0])
    schema = ", ".join([*(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.select(*keys).schema),
                        "n_tokens bigint, n_known bigint, base_score double, score double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, len(keys), SCORED_BYTES):
                stream, lengths = token_stream(utf8(part.column(len(keys))), model.order)
                known = model.find("words", stream[stream != BEGIN])[:, 0]
                starts = np.cumsum(lengths + 1) - lengths - 1
                base = np.log10((known + 0.5) / (total + 0.5 * (words + 1)))
                scores = [np.add.reduceat(values, starts) for values in ((known > 0).astype(np.int64), base, np.log10(model.probabilities(stream)))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(lengths + 1), *map(pa.array, scores)],
                                                 names=[*keys, "n_tokens", "n_known", "base_score", "score"])
    return docs.select(*keys, "text").mapInArrow(run, schema)

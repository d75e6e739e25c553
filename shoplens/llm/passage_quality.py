"""Document quality by attention over passages, learned from document labels only.

A document is a bag of passages of 64 words. Every passage of the whole text is
measured (kinds of characters, hashed letter pairs, repeated words), encoded by
a small dense layer and given a gated attention weight. The document's score is
read off the weighted mean of its encoded passages, so one bad passage can
decide and the model learns which passages matter without passage labels.

Training reads a bounded sample of labelled documents; scoring is one pass over
the corpus in which no row leaves its partition. Only text is an input.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import labelled_texts, map_texts

PASSAGE_WORDS = 64
PAIR_BUCKETS = 64
KINDS = 12
WIDTH = KINDS + PAIR_BUCKETS + 4


def byte_kinds() -> np.ndarray:
    """A kind for each byte of UTF-8: white space, digit, lower, upper, beyond ASCII, then groups of signs."""
    kinds = np.full(256, 5, dtype=np.uint8)
    kinds[[*b" \t\n\v\f\r"]] = 0
    kinds[[*b"0123456789"]] = 1
    kinds[ord("a"):ord("z") + 1] = 2
    kinds[ord("A"):ord("Z") + 1] = 3
    kinds[128:] = 4
    for kind, signs in enumerate((b".,;:", b"!?", b"|", b"#*$%&<>", b"'\"()-", b"_=+~^`\\/@{}[]"), start=6):
        kinds[[*signs]] = kind
    return kinds


KIND = byte_kinds()


def passages(text: bytes) -> np.ndarray:
    """One row of measurements per passage; a text without words is one row of zeros."""
    data = np.frombuffer(text.lstrip(b" \t\n\v\f\r"), dtype=np.uint8)
    if not len(data):
        return np.zeros((1, WIDTH), dtype=np.float32)
    kind = KIND[data]
    blank = kind == 0
    starts = np.flatnonzero(~blank & np.append(True, blank)[:-1])
    count = -(-len(starts) // PASSAGE_WORDS)
    # The passage of each byte; blanks belong to the word before them.
    sizes = np.diff(np.append(starts[::PASSAGE_WORDS], len(data)))
    passage = np.repeat(np.arange(count), sizes)
    out = np.empty((count, WIDTH), dtype=np.float32)
    out[:, :KINDS] = np.bincount(passage * KINDS + kind, minlength=count * KINDS).reshape(count, KINDS)
    pairs = (data[:-1].astype(np.int64) * 37 + data[1:] * 11) % PAIR_BUCKETS
    out[:, KINDS:-4] = np.bincount(passage[1:] * PAIR_BUCKETS + pairs, minlength=count * PAIR_BUCKETS).reshape(count, -1)
    out[:, :-4] /= np.maximum(sizes, 1)[:, None]
    # Words as numbers, to count repeats.
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    mixed = np.where(blank, 0, (data + np.uint64(1)) * (place.astype(np.uint64) * np.uint64(0x9E3779B1) + np.uint64(0x85EBCA77)))
    words = np.add.reduceat(mixed, starts) % np.uint64(1 << 40)
    of = np.arange(len(starts), dtype=np.uint64) // np.uint64(PASSAGE_WORDS)
    in_passage = np.bincount(of.astype(np.int64), minlength=count)
    different = np.unique(of << np.uint64(40) | words) >> np.uint64(40)
    out[:, -4] = 1 - np.bincount(different.astype(np.int64), minlength=count) / in_passage
    again = np.concatenate(([False], words[1:] == words[:-1]))
    out[:, -3] = np.bincount(of.astype(np.int64), weights=again, minlength=count) / in_passage
    out[:, -2] = np.log1p(sizes / in_passage) / 4
    out[:, -1] = in_passage / PASSAGE_WORDS
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageAttention:
    """The model: a passage encoder, gated attention and a logistic read-out."""

    def __init__(self, width: int = WIDTH, hidden: int = 16, gates: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed)
        near = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.mean, self.scale = np.zeros(width, np.float32), np.ones(width, np.float32)
        self.w = {"encode": near(width, hidden), "encode0": np.zeros(hidden, np.float32), "tanh": near(hidden, gates),
                  "gate": near(hidden, gates), "attend": near(gates), "read": near(hidden), "read0": np.zeros(1, np.float32)}

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for stacked passages; ``starts`` holds each document's first row."""
        w = self.w
        encoded = np.tanh(rows @ w["encode"] + w["encode0"])
        tanh, gate = np.tanh(encoded @ w["tanh"]), sigmoid(encoded @ w["gate"])
        lengths = np.diff(np.append(starts, len(rows)))
        logits = (tanh * gate) @ w["attend"]
        weight = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), lengths))
        weight /= np.repeat(np.add.reduceat(weight, starts), lengths)
        pooled = np.add.reduceat(weight[:, None] * encoded, starts)
        return {"encoded": encoded, "tanh": tanh, "gate": gate, "weight": weight, "pooled": pooled, "lengths": lengths,
                "score": sigmoid(pooled @ w["read"] + w["read0"])}

    def gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, x = self.w, self.forward(rows, starts)
        error = (x["score"] - labels) / len(labels)
        to_pooled = np.repeat(error[:, None] * w["read"], x["lengths"], axis=0)
        through = (to_pooled * (x["encoded"] - np.repeat(x["pooled"], x["lengths"], axis=0))).sum(axis=1) * x["weight"]
        to_tanh = through[:, None] * w["attend"] * x["gate"] * (1 - x["tanh"] ** 2)
        to_gate = through[:, None] * w["attend"] * x["tanh"] * x["gate"] * (1 - x["gate"])
        to_encoded = x["weight"][:, None] * to_pooled + to_tanh @ w["tanh"].T + to_gate @ w["gate"].T
        to_rows = to_encoded * (1 - x["encoded"] ** 2)
        return {"encode": rows.T @ to_rows, "encode0": to_rows.sum(axis=0), "tanh": x["encoded"].T @ to_tanh,
                "gate": x["encoded"].T @ to_gate, "attend": (x["tanh"] * x["gate"]).T @ through,
                "read": x["pooled"].T @ error, "read0": error.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 60, batch: int = 128, rate: float = 0.01,
            decay: float = 1e-4) -> PassageAttention:
        """Adam over shuffled batches of documents. Without both labels the scores stay at the share of label 1."""
        if not len(labels):
            return self
        rows = np.concatenate(bags)
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.w["read0"][:] = np.log(share / (1 - share))
        if labels.min() == labels.max():
            self.w["read"][:] = 0
            return self
        bags = [(bag - self.mean) / self.scale for bag in bags]
        draw = np.random.default_rng(1)
        first, second = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        step = 0
        for epoch in range(epochs):
            order = draw.permutation(len(bags))
            for at in range(0, len(order), batch):
                part, step = order[at:at + batch], step + 1
                lengths = [len(bags[i]) for i in part]
                found = self.gradients(np.concatenate([bags[i] for i in part]), np.cumsum([0, *lengths[:-1]]),
                                       labels[part])
                for k, g in found.items():
                    g = g + decay * self.w[k]
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    self.w[k] -= (rate * (1 - epoch / epochs) * (first[k] / (1 - 0.9 ** step))
                                  / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        return self

    def score(self, texts: list[bytes]) -> np.ndarray:
        bags = [passages(text) for text in texts]
        starts = np.cumsum([0, *(len(bag) for bag in bags[:-1])])
        return self.forward((np.concatenate(bags) - self.mean) / self.scale, starts)["score"]


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> PassageAttention:
    """Fit the model on the texts of at most ``sample`` ids with a ``label`` of 0 or 1; others are skipped.

    Passages are measured on the executors; only measurements reach the driver,
    one document's for each id.
    """
    picked = labelled_texts(docs, labels.where("label in (0, 1)"), sample)

    def make():
        return lambda texts: [pa.array([passages(text).astype("<f2").tobytes() for text in texts], pa.binary())]
    found = (map_texts(picked, "bag binary", make, ("doc_id", "label")).groupBy("doc_id", "label")
             .agg(F.min("bag").alias("bag")).orderBy("doc_id").toPandas())
    bags = [np.frombuffer(bag, dtype="<f2").astype(np.float32).reshape(-1, WIDTH) for bag in found["bag"]]
    return PassageAttention().fit(bags, found["label"].to_numpy(dtype=np.float32))


def score_documents(docs: DataFrame, model: PassageAttention, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` columns and ``score``, 0 to 1, higher where label 1 is likelier.

    NULL and empty texts are scored as one passage without words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        return lambda texts: [pa.array(sent.value.score(texts).astype(np.float64))]
    return map_texts(docs, "score double", make, keys)

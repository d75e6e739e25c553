"""Mix documents so that the expected tokens per domain match target weights.

Documents do not need a domain of their own. A classifier learned from a
labelled table gives every document a posterior over domains, and each document
counts toward a domain in that proportion. A non-negative rate per document
(how often it is used) is then fitted by projected-gradient least squares:
expected domain totals are sums over all documents, so a pass over them adds up
a few numbers per domain. Only those totals reach the driver.

The gradient step is implicit. Plain steps follow the gap that they set out from
and need very many passes where targets are out of reach. An implicit step
follows the gap that it leaves behind, so one very long step ends at the least
squares solution, and of several solutions at the one closest to using every
document once. A document's rate is then 1 plus its posterior times the step,
projected onto the allowed rates, and nothing has to be stored per document.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import labelled_texts, map_texts, store

PAIR_BUCKETS = 1024
# A share of tokens this far from its target is reported.
MISSED = 0.005
log = logging.getLogger(__name__)


def letter_pairs(text: bytes) -> np.ndarray:
    """Hashed pairs of neighbouring bytes of the whole text, as square roots of their shares."""
    data = np.frombuffer(text, dtype=np.uint8)
    counts = np.bincount((data[:-1].astype(np.int32) * 131 + data[1:] * 7) % PAIR_BUCKETS, minlength=PAIR_BUCKETS)
    return np.sqrt(counts / max(len(data) - 1, 1)).astype(np.float32)


class DomainClassifier:
    """Softmax regression over hashed letter pairs."""

    def __init__(self, domains: list[str]):
        self.domains = domains
        self.weights = np.zeros((PAIR_BUCKETS + 1, len(domains)), dtype=np.float32)

    def posteriors(self, rows: np.ndarray) -> np.ndarray:
        logits = rows @ self.weights[:-1] + self.weights[-1]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def fit(self, rows: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 8.0,
            decay: float = 1e-5) -> DomainClassifier:
        truth = np.eye(len(self.domains), dtype=np.float32)[labels]
        speed = np.zeros_like(self.weights)
        for _ in range(steps):
            error = (self.posteriors(rows) - truth) / len(rows)
            speed = 0.9 * speed - 0.1 * rate * (np.vstack([rows.T @ error, error.sum(axis=0)]) + decay * self.weights)
            self.weights += speed
        return self


def train(docs: DataFrame, labels: DataFrame, domains: list[str], sample: int = 4000) -> DomainClassifier:
    """Fit on the texts of at most ``sample`` ids whose ``label`` is one of the ``domains``; others are skipped.

    Without any label every domain is equally likely for every document.
    """
    model = DomainClassifier(domains)
    picked = labelled_texts(docs, labels.where(F.col("label").isin(domains)), sample)

    def make():
        return lambda texts: [pa.array([letter_pairs(text).astype("<f2").tobytes() for text in texts], pa.binary())]
    found = (map_texts(picked, "pairs binary", make, ("doc_id", "label")).groupBy("doc_id", "label")
             .agg(F.min("pairs").alias("pairs")).orderBy("doc_id").toPandas())
    if found.empty:
        return model
    measured = np.frombuffer(b"".join(found["pairs"]), dtype="<f2").astype(np.float32).reshape(-1, PAIR_BUCKETS)
    return model.fit(measured, found["label"].map(domains.index).to_numpy())


def memberships(docs: DataFrame, model: DomainClassifier, keys: tuple[str, ...] = ("doc_id",),
                mixture: Mixture | None = None) -> DataFrame:
    """The ``keys`` columns with ``n_tokens`` (words between ASCII white space) and ``posteriors``, an array by domain.

    With a ``mixture`` also ``rate``.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model, mixture))

    def make():
        model, mixture = sent.value

        def work(texts: list[bytes]) -> list[pa.Array]:
            found = model.posteriors(np.stack([letter_pairs(text) for text in texts])).astype(np.float64)
            ends = np.arange(len(texts) + 1, dtype=np.int32) * found.shape[1]
            columns = [pa.array([len(text.split()) for text in texts], pa.int64()),
                       pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))]
            return columns + ([pa.array(stepped(found, mixture.step, mixture.bounds))] if mixture else [])
        return work
    return map_texts(docs, "n_tokens bigint, posteriors array<double>" + ", rate double" * bool(mixture), make, keys)


def stepped(posteriors: np.ndarray, step: np.ndarray, bounds: tuple[float, float]) -> np.ndarray:
    """Rates after a gradient step from a rate of 1, projected onto the allowed rates."""
    return np.clip(1 + posteriors @ step, *bounds)


def stacked(column: pa.Array) -> np.ndarray:
    """Equally long lists as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


@dataclass
class Mixture:
    """What a document's rate follows from: its posteriors under ``model`` and the gradient step.

    ``targets`` and ``reached`` are shares of tokens by domain; no tokens reach none.
    """

    model: DomainClassifier
    step: np.ndarray
    bounds: tuple[float, float]
    targets: dict[str, float]
    reached: dict[str, float]

    def missed(self) -> dict[str, tuple[float, float]]:
        """Target and reached share of the domains that are off target."""
        return {domain: (self.targets[domain], share) for domain, share in self.reached.items()
                if abs(share - self.targets[domain]) > MISSED}


def adder(members: DataFrame) -> Callable[[Callable], np.ndarray]:
    """A function that adds up what ``work(tokens, posteriors)`` gives for all parts of the stored memberships."""
    def add(work: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [work(batch.column(0).to_numpy(zero_copy_only=False).astype(float), stacked(batch.column(1)))
                     for batch in batches if batch.num_rows]
            part = np.sum(parts, axis=0) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(part))), pa.array(part)], names=["place", "part"])
        return (members.select("n_tokens", "posteriors").mapInArrow(run, "place bigint, part double")
                .groupBy("place").agg(F.sum("part").alias("part")).orderBy("place").toPandas()["part"].to_numpy())
    return add


# Lengths of the implicit step, as multiples of the longest plain step that cannot overshoot. The second one matters where
# rates of hundreds and more bring the totals nearer.
LENGTHS = (1e6, 1e8)
# Shares of a correction that are tried in one pass.
TRIED = (1, 0.5, 0.25, 0.1, 0.03, 0.01, 0.001)


def fit_step(add: Callable[[Callable], np.ndarray], share: np.ndarray, total: float | None, bounds: tuple[float, float],
             tolerance: float = 1e-4, most_passes: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The step that brings expected domain totals as near to ``share`` of ``total`` as the bounds allow, and those totals.

    The step is corrected pass by pass until it equals its length times the gap
    it leaves, every domain is right to ``tolerance`` of all tokens, or
    ``most_passes`` are over for this length. Each correction lowers a convex
    function whose lowest point is that step. Of all steps seen, starting with
    none, the one that leaves the smallest gap is returned.
    """
    size = len(share)

    def look(steps: list[np.ndarray]) -> np.ndarray:
        """For every step: the function's value without its simple part, the totals, and how they answer to a further step."""
        def work(tokens: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
            found = []
            for step in steps:
                wish, rates = posteriors @ step, stepped(posteriors, step, bounds)
                free = tokens * (rates == 1 + wish)
                found += [[tokens @ (rates * wish - (rates - 1) ** 2 / 2)], (tokens * rates) @ posteriors,
                          ((posteriors * free[:, None]).T @ posteriors).ravel()]
            return np.concatenate(found)
        return add(work).reshape(-1, 1 + size + size * size)

    none = np.zeros(size)
    plain = add(lambda tokens, posteriors: np.append(tokens @ posteriors, (posteriors * tokens[:, None]).T @ posteriors))
    if not len(plain) or not plain[:size].sum():
        return none, none
    plain, products = plain[:size], plain[size:].reshape(size, size)
    plain_length = 1 / np.linalg.eigvalsh(products)[-1]
    goal = share * (total if total is not None else plain.sum() if bounds[0] < 1 else (plain / np.maximum(share, 1e-9)).max())
    step, (state,) = none, look([none])
    nearest = (np.inf, none, none)
    for stiffness in (1 / (length * plain_length) for length in LENGTHS):
        for _ in range(most_passes):
            totals = state[1:1 + size]
            gap = goal - totals
            nearest = min(nearest, (float(gap @ gap), step, totals), key=lambda seen: seen[0])
            if np.abs(gap).max() <= tolerance * goal.sum():
                return step, totals
            miss = gap - stiffness * step
            if np.abs(miss).max() <= tolerance / 10 * goal.sum():
                break
            whole = np.linalg.solve(state[1 + size:].reshape(size, size) + stiffness * np.eye(size), miss)
            tried = [step + part * whole for part in TRIED]
            states = look(tried)
            best = np.argmin([stiffness / 2 * (one @ one) - goal @ one + seen[0] for one, seen in zip(tried, states)])
            step, state = tried[best], states[best]
    return nearest[1:]


def fit(docs: DataFrame, model: DomainClassifier, weights: dict[str, float], total_tokens: float | None = None,
        least_rate: float = 0.0, most_rate: float = np.inf) -> Mixture:
    """Fit document rates to target shares of the model's domains.

    ``total_tokens`` defaults to the tokens at hand; with a ``least_rate`` of 1,
    which keeps every document, to the smallest total that allows it. A
    ``most_rate`` bounds how often one document is repeated; domains too small to
    reach their target within it come as near as it allows. Missed targets are
    logged as a warning and stay readable in the mixture.
    """
    if list(weights) != model.domains:
        raise ValueError("weights must name the model's domains in their order")
    members = store(memberships(docs, model, ()), "memberships")
    bounds = (least_rate, most_rate)
    step, totals = fit_step(adder(members), np.array(list(weights.values())) / sum(weights.values()), total_tokens, bounds)
    mixture = Mixture(model, step, bounds, {domain: weight / sum(weights.values()) for domain, weight in weights.items()},
                      dict(zip(weights, (totals / totals.sum()).tolist())) if totals.sum() else {})
    for domain, (target, share) in mixture.missed().items():
        log.warning("%s has %.1f %% of the tokens, its target is %.1f %%", domain, 100 * share, 100 * target)
    return mixture


def rates(docs: DataFrame, mixture: Mixture, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` columns with ``n_tokens``, ``posteriors`` and ``rate`` of every document.

    Documents without words have a rate like any other, but count for no tokens.
    """
    return memberships(docs, mixture.model, keys, mixture)


def copies(rate: str = "rate", key: str = "doc_id"):
    """Whole copies to use of a document: its rate rounded up or down by a fixed draw from its key, right on average."""
    draw = F.pmod(F.xxhash64(F.lit("copies"), key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return F.floor(F.col(rate) + draw).cast("int")

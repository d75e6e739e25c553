"""Roles and turns of raw chat transcripts by a hidden Markov model.

Transcripts mark speakers in many ways, or leave a mark out. Each line is
observed by its marker, if any, and by a few features of its text. Hidden states
say who speaks and whether the line starts a turn. The likeliest path through
all lines (Viterbi) gives the turns, which are then written in one canonical
form. How roles follow each other, how long turns are and what each role's lines
look like is counted in a table of conversations with known roles.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import map_texts

ROLES = ("system", "user", "assistant")
# Names that speakers go by, per role.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "you", "question", "q", "customer", "client", "prompt", "me"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "agent", "model", "response", "support"),
}
ROLE_OF = {name: role for role, names in enumerate(SPEAKERS.values()) for name in names}
UNKNOWN, NONE = len(ROLES), len(ROLES) + 1
# "User:", "**AI:**", "[human]", "<|assistant|>", "### Question:"; an unknown name needs the colon.
MARKER = re.compile(r"\s*(?:#{1,6}\s*|\*\*|__|>\s*)?(?:<\|?|\[)?([A-Za-z][A-Za-z ]{0,19}?)(?:\s*(?:\|?>|\])\s*:?|\s*:)(?:\*\*|__)?(?:\s+|$)")
# How likely a turn of a role starts with its own marker, another role's, an unknown name, none; and the same inside a turn.
STARTS, INSIDE = (0.85, 0.01, 0.04, 0.10), (0.002, 0.002, 0.016, 0.98)
KINDS = 8


def line_kind(text: Column) -> Column:
    """A line's text as a number below ``KINDS``: ends in a question, over 80 characters, over 240."""
    return (F.rtrim(text).endswith("?").cast("int") + 2 * (F.length(text) > 80).cast("int")
            + 4 * (F.length(text) > 240).cast("int"))


@dataclass
class TurnModel:
    """Log probabilities: ``first[role]``, ``follow[role, next]``, ``stay[role]`` and ``looks[role, starts, kind]``."""

    first: np.ndarray
    follow: np.ndarray
    stay: np.ndarray
    looks: np.ndarray


def train(turns: DataFrame) -> TurnModel:
    """Count a table of ``conv_id``, ``turn``, ``role`` and ``text``; rows of other roles are skipped.

    All counts add up before they are shuffled, and following turns meet by
    conversation and number, so no conversation is gathered. Every count starts
    at one, so an empty table gives a uniform model.
    """
    number = F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")).cast("int") - 1
    turns = turns.select("conv_id", "turn", number.alias("role"), "text").where("role >= 0")
    places = turns.select("conv_id", "turn", "role").distinct()
    after = places.select("conv_id", (F.col("turn") - 1).alias("turn"), F.col("role").alias("next"))
    pairs = places.join(after, ["conv_id", "turn"]).groupBy("role", "next").count().collect()
    first = places.groupBy("conv_id").agg(F.min(F.struct("turn", "role")).alias("first")).groupBy("first.role").count().collect()
    lines = turns.select("role", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("at", "line"))
    looks = lines.groupBy("role", (F.col("at") == 0).cast("int").alias("starts"), line_kind(F.col("line")).alias("kind")).count().collect()
    counts = TurnModel(np.ones(3), np.ones((3, 3)), np.ones(3), np.ones((3, 2, KINDS)))
    for row in first:
        counts.first[row[0]] += row["count"]
    for row in pairs:
        counts.follow[row["role"], row["next"]] += row["count"]
    for row in looks:
        counts.looks[row["role"], row["starts"], row["kind"]] += row["count"]
    going_on, starting = counts.looks[:, 0].sum(axis=1), counts.looks[:, 1].sum(axis=1)
    return TurnModel(*(np.log(part) for part in (
        counts.first / counts.first.sum(), counts.follow / counts.follow.sum(axis=1, keepdims=True),
        going_on / (going_on + starting), counts.looks / counts.looks.sum(axis=2, keepdims=True))))


def observe(line: str) -> tuple[int, int, str]:
    """The marker's role (or ``UNKNOWN`` or ``NONE``), the kind of the rest, and the rest."""
    match = MARKER.match(line)
    marker, rest = NONE, line
    if match:
        marker = ROLE_OF.get(match[1].strip().lower(), UNKNOWN)
        if marker != UNKNOWN:
            rest = line[match.end():]
    return marker, rest.rstrip(" ").endswith("?") + 2 * (len(rest) > 80) + 4 * (len(rest) > 240), rest


def marker_odds() -> np.ndarray:
    """Log probability of each marker by role and whether a turn starts."""
    odds = np.empty((3, 2, NONE + 1))
    for starts, (own, other, unknown, none) in enumerate((INSIDE, STARTS)):
        odds[:, starts, :3] = other
        odds[range(3), starts, range(3)] = own
        odds[:, starts, UNKNOWN], odds[:, starts, NONE] = unknown, none
    return np.log(odds)


def parse(transcript: str, model: TurnModel, known: int = 0) -> list[tuple[str, str]]:
    """Role and text of each turn. Blank lines before a turn are dropped; text is kept as it is otherwise.

    The first ``known`` lines are context: they help to tell who speaks next and
    are left out. A turn that goes on from them is returned under its role.
    """
    lines = [observe(line) for line in transcript.split("\n")]
    while lines and not lines[0][2].strip() and lines[0][0] == NONE:
        lines.pop(0)
        known -= 1
    if not lines:
        return []
    markers = marker_odds()
    # States 0 to 2 start a turn of that role, 3 to 5 go on with it.
    moves = np.full((6, 6), -np.inf)
    leave = np.log1p(-np.exp(model.stay))[:, None]
    moves[:3, :3] = moves[3:, :3] = leave + model.follow
    moves[range(3), range(3, 6)] = moves[range(3, 6), range(3, 6)] = model.stay
    seen = np.array([np.concatenate([markers[:, 1, marker] + model.looks[:, 1, kind],
                                     markers[:, 0, marker] + model.looks[:, 0, kind]]) for marker, kind, _ in lines])
    best = np.append(model.first, [-np.inf] * 3) + seen[0]
    back = []
    for now in seen[1:]:
        ways = best[:, None] + moves
        back.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + now
    path = [int(best.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    turns: list[tuple[str, list[str]]] = []
    for state, (_, _, text) in list(zip(reversed(path), lines))[max(known, 0):]:
        if state < 3 or not turns and text.strip():
            turns.append((ROLES[state % 3], []))
        if turns:
            turns[-1][1].append(text)
    return [(role, "\n".join(text).strip()) for role, text in turns]


def render(turns: list[tuple[str, str]]) -> str:
    """The canonical form: a line with the role between bars, then the turn's text."""
    return "\n".join(f"<|{role}|>\n{text}" for role, text in turns)


def format_transcripts(transcripts: DataFrame, model: TurnModel, keys: tuple[str, ...] = ("conv_id",),
                       context: str | None = None) -> DataFrame:
    """The ``keys`` columns with ``roles`` (array by turn), ``n_turns`` and ``text`` in canonical form.

    NULL and blank transcripts have no turns and empty text. ``context`` names a
    column with the lines that came right before a transcript, NULL if it starts
    the chat.
    """
    # The number of context lines, then those lines, then the transcript.
    before = F.lit(None).cast("string") if context is None else F.col(context)
    text = F.concat(F.coalesce(F.concat(F.size(F.split(before, "\n", -1)), F.lit("\n"), before), F.lit("0")), F.lit("\n"),
                    F.coalesce("text", F.lit("")))
    transcripts = transcripts.select(*keys, text.alias("_lines"))

    def make():
        def work(texts: list[bytes]) -> list[pa.Array]:
            split = [text.decode("utf-8", "replace").split("\n", 1) for text in texts]
            turns = [parse(text, model, int(known)) for known, text in split]
            return [pa.array([[role for role, _ in found] for found in turns], pa.list_(pa.string())),
                    pa.array(list(map(len, turns)), pa.int64()), pa.array(list(map(render, turns)), pa.string())]
        return work
    return map_texts(transcripts, "roles array<string>, n_turns bigint, text string", make, keys, "_lines")

"""Chat transcripts as plain text, parsed into turns.

A hidden Markov model reads a transcript line by line. The hidden state of a
line is its role and whether it begins a turn or goes on with one. What it
shows is the word in front of a colon, if it looks like a speaker marker,
and a few features of the line itself. The Viterbi path gives the most
likely roles of all lines together, so that lines without a marker, or with
an unknown one, are read from their surroundings. Turns are then written in
one canonical form.

Speaker names have no bound. The most frequent ones go to all tasks with the
model; the others stay in a table, and each transcript is joined with those
that it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgraph.config import ship_package
from mailgraph.llm import batches
from mailgraph.llm.tables import stored

ROLES = ("system", "user", "assistant")
# Speaker names that go to all tasks.
SHARED_MARKERS = 1_000

_MARKER = re.compile(r"\s*[\[<(*#]*\s*([^\W\d_][\w .'-]{0,30}?)\s*[\])>*]*\s*[:>]\s*[*]*(?:\s+|$)")
_RARE, _HASH = "rare markers", "text hash"
_TURN = "<|{role}|>\n{text}\n<|end|>"


def marker_of(line: str) -> tuple[str, str]:
    """The speaker marker that a line starts with ('' if none), and the rest."""
    found = _MARKER.match(line)
    return (found[1].lower(), line[found.end():]) if found else ("", line)


def observed(line: str, after_blank: bool) -> tuple[str, str]:
    """What the model sees of a line: its marker, and its shape."""
    marker, text = marker_of(line)
    text = text.rstrip()
    shape = "blank" if not text else "question" if text.endswith("?") else (
        "long" if len(text) > 200 else "short")
    return marker, f"{shape}{'+' if after_blank else ''}"


class RoleModel(NamedTuple):
    """Log probabilities. States are (role, begins a turn) pairs: state
    2 * r begins a turn of ROLES[r], state 2 * r + 1 goes on with it.
    `unknown` stands for markers without counts."""

    start: np.ndarray
    steps: np.ndarray
    markers: dict[str, np.ndarray]
    unknown: np.ndarray
    shapes: dict[str, np.ndarray]

    def states(self, lines: list[str], rare: dict[str, np.ndarray]) -> list[int]:
        """The most likely state of each line (Viterbi). `rare` holds markers
        beside those of the model."""
        score, back, after_blank = None, [], False
        for line in lines:
            marker, shape = observed(line, after_blank)
            after_blank = not line.strip()
            known = self.markers.get(marker)
            seen = rare.get(marker, self.unknown) if known is None else known
            seen = seen + self.shapes.get(shape, 0.0)
            if score is None:
                score = self.start + seen
                continue
            ways = score[:, None] + self.steps
            back.append(ways.argmax(axis=0))
            score = ways.max(axis=0) + seen
        if score is None:
            return []
        path = [int(score.argmax())]
        for best in reversed(back):
            path.append(int(best[path[-1]]))
        return path[::-1]


class Roles(NamedTuple):
    """A trained model, and a table of the markers that it leaves out
    (`marker`, `weights`); None if it holds all."""

    model: RoleModel
    rare: DataFrame | None


def train(labelled: DataFrame, text_column: str = "transcript",
          roles_column: str = "line_roles", shared_markers: int = SHARED_MARKERS) -> Roles:
    """Count the model from transcripts with known lines: `line_roles` holds
    for each line its role, with `+` in front where it begins a turn. Counts
    are summed over all rows. The `shared_markers` most frequent markers go to
    all tasks; how many changes no result."""
    ship_package(labelled.sparkSession)
    names = [f"{plus}{role}" for role in ROLES for plus in ("+", "")]
    number = {n: i for i, n in enumerate(names)}

    def tally(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            sums: dict[tuple, int] = {}
            for text, roles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                before, after_blank = -1, False
                for line, role in zip((text or "").split("\n"), roles or ()):
                    state = number.get(role)
                    if state is None:
                        break
                    marker, shape = observed(line, after_blank)
                    after_blank = not line.strip()
                    for key in (("step", str(before), state), ("marker", marker, state),
                                ("shape", shape, state)):
                        sums[key] = sums.get(key, 0) + 1
                    before = state
            kind, value, state = zip(*sums) if sums else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(kind, pa.string()), pa.array(value, pa.string()),
                 pa.array(state, pa.int32()), pa.array(sums.values(), pa.int64())],
                ["kind", "value", "state", "n"])

    counts = stored(
        labelled.select(F.col(batches.quoted(text_column)).alias("text"),
                        F.col(batches.quoted(roles_column)).alias("roles"))
        .mapInArrow(tally, "kind string, value string, state int, n long")
        .groupBy("kind", "value").agg(F.sum("n").alias("all"), F.array(*(
            F.sum(F.when(F.col("state") == i, F.col("n")).otherwise(0))
            for i in range(len(names)))).alias("by")))
    tables: dict[str, dict[str, np.ndarray]] = {"step": {}, "shape": {}}
    for row in counts.where("kind <> 'marker'").collect():
        tables[row["kind"]][row["value"]] = np.array(row["by"], float)
    shapes = sum(tables["shape"].values(), np.zeros(len(names))) + 0.5 * (len(tables["shape"]) + 1)

    markers = counts.where("kind = 'marker'").select(F.col("value").alias("marker"), "all", "by")
    sums = markers.agg(F.count("*"), *(F.sum(F.col("by")[i]) for i in range(len(names)))).first()
    total = np.array([n or 0 for n in sums[1:]]) + 0.5 * (sums[0] + 1)
    weighted = markers.select("marker", "all", F.array(*(
        F.log((F.col("by")[i] + 0.5) / F.lit(float(total[i]))) for i in range(len(names)))).alias("weights"))
    shared = weighted.orderBy(F.desc("all"), "marker").limit(shared_markers).collect()
    rare = None
    if len(shared) < sums[0]:
        last = shared[-1]
        rare = weighted.where((F.col("all") < last["all"]) | (
            (F.col("all") == last["all"]) & (F.col("marker") > last["marker"]))).drop("all")
    # an unknown marker begins a turn, of any role
    unknown = np.log(np.where(np.arange(len(names)) % 2, 0.05, 0.5) / total)

    steps = np.array([tables["step"].get(str(i), np.zeros(len(names))) for i in range(-1, len(names))])
    steps += 0.1
    for state in range(len(names)):  # a turn goes on in its own role only
        allowed = np.arange(len(names)) % 2 == 0
        allowed[state | 1] = True
        steps[state + 1, ~allowed] = 1e-9
    steps[0, 1::2] = 1e-9
    logs = np.log(steps / steps.sum(axis=1, keepdims=True))
    return Roles(RoleModel(logs[0], logs[1:],
                           {r["marker"]: np.array(r["weights"]) for r in shared}, unknown,
                           {k: np.log((v + 0.5) / shapes) for k, v in tables["shape"].items()}), rare)


def turns(text: str | None, model: RoleModel,
          rare: dict[str, np.ndarray]) -> list[tuple[str, str]]:
    """(role, text) of each turn; markers are taken off where a turn begins."""
    if not (text or "").strip():
        return []
    lines, out = text.split("\n"), []
    for line, state in zip(lines, model.states(lines, rare)):
        if state % 2 == 0:
            out.append((ROLES[state // 2], [marker_of(line)[1]]))
        else:
            out[-1][1].append(line)
    return [(role, "\n".join(x).strip()) for role, x in out]


def render(parsed: list[tuple[str, str]]) -> str:
    """The canonical form. Text that looks like its marks is escaped."""
    return "\n".join(_TURN.format(role=role, text=text.replace("<|", "<\\|"))
                     for role, text in parsed)


def _with_rare_markers(transcripts: DataFrame, text: Column, roles: Roles) -> DataFrame:
    """`transcripts` with the rare markers that each text holds. Texts that
    share a hash get each other's too, which changes nothing."""
    shared = set(roles.model.markers)

    def held(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [(h, m) for h, t in zip(*(c.to_pylist() for c in batch.columns))
                     for m in {marker_of(line)[0] for line in (t or "").split("\n")} - shared]
            yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in found], pa.int64()),
                                              pa.array([m for _, m in found], pa.string())],
                                             [_HASH, "marker"])

    found = (transcripts.select(F.xxhash64(text), text).mapInArrow(held, f"`{_HASH}` long, marker string")
             .distinct().join(roles.rare, "marker")
             .groupBy(_HASH).agg(F.collect_list(F.struct("marker", "weights")).alias(_RARE)))
    return transcripts.join(found, F.xxhash64(text) == F.col(_HASH), "left").drop(_HASH)


def formatted(transcripts: DataFrame, roles: Roles,
              text_column: str = "transcript") -> DataFrame:
    """`transcripts` with `roles` (of its turns), `texts` (what each says) and
    `chat` (the canonical form), which replace columns of these names. Null
    and blank transcripts have no turns."""
    ship_package(transcripts.sparkSession)
    model = roles.model
    rows = transcripts
    if roles.rare is not None:
        rows = _with_rare_markers(rows, F.col(batches.quoted(text_column)).cast("string"), roles)

    def run(part: pa.RecordBatch) -> list[list]:
        texts = part.column("text").to_pylist()
        rare = [None] * len(texts)
        if part.column("row").type.get_field_index(_RARE) >= 0:
            rare = part.column("row").field(_RARE).to_pylist()
        parsed = [turns(t, model, {m["marker"]: np.array(m["weights"]) for m in found or ()})
                  for t, found in zip(texts, rare)]
        return [pa.array([[r for r, _ in p] for p in parsed], pa.list_(pa.string())),
                pa.array([[t for _, t in p] for p in parsed], pa.list_(pa.string())),
                [render(p) for p in parsed]]

    return batches.with_text_columns(
        rows, text_column, "roles array<string>, texts array<string>, chat string", run).drop(_RARE)

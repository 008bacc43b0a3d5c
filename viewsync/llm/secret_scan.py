"""Finding secrets: all rules run as one automaton in a single pass over the bytes."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsync.llm.automaton import Automaton, compile_rules
from viewsync.llm.text_batches import text_slices


@dataclass(frozen=True)
class Rule:
    """``lead`` comes before the secret and ``body`` is its character class, taken as long as it goes.

    Matches whose body is shorter than ``least`` characters are dropped; the characters of
    ``counted`` that end the lead (as in key prefixes) count towards it.
    """

    name: str
    lead: str
    body: str
    least: int
    counted: int = 0
    ignore_case: bool = False


#: Assigned passwords and keys, cloud access keys, long hexadecimal keys.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 8,
         ignore_case=True),
    Rule("access", "AKIA", "[A-Z0-9]", 16, counted=4),
    Rule("hex", "", "[0-9a-f]", 32),
)

#: Further credentials with a fixed lead: code-host tokens, chat tokens, signed web tokens.
MORE_RULES = (
    Rule("code_host", "gh[pousr]_", "[A-Za-z0-9]", 36),
    Rule("chat", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("web_token", "eyJ", "[A-Za-z0-9_.-]", 40, counted=3),
)

#: Stretches scanned side by side; each step moves all of them by one byte.
_LANES = 4096


@lru_cache(maxsize=4)
def _automata(rules: tuple[Rule, ...]) -> tuple[Automaton, list[Automaton]]:
    """The search automaton of all rules, and for each rule one that reads its lead backwards."""
    if len(rules) > 63:
        raise ValueError("an automaton can tell 63 rules apart")
    both = compile_rules([(f"{r.lead}{r.body}+", r.ignore_case) for r in rules])
    return both, [compile_rules([(r.lead, r.ignore_case)], search=False, backwards=True) for r in rules]


def _accepting(data: np.ndarray, machine: Automaton) -> np.ndarray:
    """For each byte, the bits of the rules of which a match ends there.

    The bytes are read once. They are cut into stretches that start behind a byte which leads
    every state back to the start, so the stretches can be read side by side.
    """
    found = np.zeros(len(data), np.min_scalar_type(int(machine.accepts.max())))  # a bit for each rule
    if not len(data):
        return found
    resets = np.flatnonzero((machine.step == 0).all(axis=0))
    calm = np.zeros(256, bool)
    calm[resets] = True
    cuts = np.flatnonzero(calm[data]) + 1
    wanted = np.arange(1, _LANES) * len(data) // _LANES
    at = np.searchsorted(cuts, wanted)
    starts = np.unique(np.concatenate([[0], cuts[at[at < len(cuts)]]]))
    starts = starts[starts < len(data)]
    lengths = np.diff(np.append(starts, len(data)))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    step, accepts = machine.step.astype(np.int32).ravel() * 256, machine.accepts.astype(found.dtype)
    state = np.zeros(len(starts), np.int32)
    alive = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    for k in range(lengths[0]):
        n = alive[k]
        here = starts[:n] + k
        state[:n] = step[state[:n] + data[here]]
        found[here] = accepts[state[:n] >> 8]
    return found


def find_spans(data: np.ndarray, offsets: np.ndarray, rules: tuple[Rule, ...]) -> list[list[tuple[int, int, int]]]:
    """Per text the leftmost non-overlapping matches ``(start, rule, end)`` in bytes, in order.

    A line break is put between texts, which no rule reads, so matches stay inside texts.
    """
    machine, leads = _automata(rules)
    count = len(offsets) - 1
    shifted = offsets + np.arange(count + 1)
    joined = np.full(len(data) + count, 10, np.uint8)
    keep = np.ones(len(joined), bool)
    keep[shifted[1:] - 1] = False
    joined[keep] = data
    bits = _accepting(joined, machine)
    spans: list[list[tuple[int, int, int]]] = [[] for _ in range(count)]
    for number, rule in enumerate(rules):
        on = np.zeros(len(bits) + 2, np.int8)
        on[1:-1] = (bits >> number) & 1
        change = np.diff(on)
        firsts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        if not rule.lead:  # runs of the body can't overlap, so short ones may go at once
            long = ends - firsts >= rule.least
            firsts, ends = firsts[long], ends[long]
        texts = np.searchsorted(shifted, firsts, "right") - 1
        free = 0  # where the last match ended, dropped ones included
        for first, end, text in zip(firsts.tolist(), ends.tolist(), texts.tolist()):
            begin = int(shifted[text])
            start = _lead_start(joined, first, begin, leads[number]) if rule.lead else first
            if start < free:
                first = _first_match(joined, free, end, machine, number)
                if first is None:
                    continue
                start = _lead_start(joined, first, free, leads[number])
            free = end
            if end - first + rule.counted >= rule.least:
                spans[text].append((start - begin, number, end - begin))
    return [sorted(found) for found in spans]


def _lead_start(data: np.ndarray, end: int, least: int, lead: Automaton) -> int:
    """Where the longest lead that ends before ``end`` starts."""
    state, start, at = 0, end, end
    dead = _dead_state(lead)
    while at > least and state != dead:
        at -= 1
        state = int(lead.step[state, data[at]])
        if lead.accepts[state]:
            start = at
    return start


def _first_match(data: np.ndarray, start: int, end: int, machine: Automaton, rule: int) -> int | None:
    """Where in ``data[start:end]`` a match of the rule first ends, if searched for from ``start``."""
    state = 0
    for at in range(start, end):
        state = int(machine.step[state, data[at]])
        if machine.accepts[state] >> rule & 1:
            return at
    return None


def _dead_state(machine: Automaton) -> int:
    stuck = (machine.step == np.arange(len(machine.step))[:, None]).all(axis=1) & (machine.accepts == 0)
    return int(np.flatnonzero(stuck)[0]) if stuck.any() else -1


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         extra: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """One row per row of ``docs`` with the secrets of its whole text.

    Returns ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (digest of the base
    rules' spans) and ``spans``, all spans as ``kind:start:end`` in code points, end exclusive,
    by start. ``extra`` rules add spans and never change those of the base rules. Null and
    empty texts have no spans; repeated rows give repeated results.
    """
    rules = BASE_RULES + tuple(extra)

    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            for first, last, data, offsets in text_slices(batch.column(1)):
                found = find_spans(data, offsets, rules)
                inner = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
                rows = []
                for begin, spans in zip(offsets.tolist(), found):
                    named = [(n, f"{rules[n].name}:{inner[begin + s] - inner[begin]}:{inner[begin + e] - inner[begin]}")
                             for s, n, e in spans]
                    base = [text for n, text in named if n < len(BASE_RULES)]
                    counts = [sum(n == k for n, _ in named) for k in range(len(BASE_RULES))]
                    rows.append((*counts, hashlib.sha256(",".join(base).encode()).hexdigest(),
                                 ",".join(text for _, text in named)))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, last - first), *map(pa.array, zip(*rows))],
                    ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"doc_id {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")

"""The automaton against regular expressions, on made-up credentials and odd rows."""

import random
import re

import pyarrow as pa

from viewsync.llm.automaton import compile_rules
from viewsync.llm.secret_scan import BASE_RULES, MORE_RULES, Rule, find_spans, scan
from viewsync.llm.text_batches import text_slices

PATTERNS = [
    (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                re.IGNORECASE | re.ASCII), 2, 8),
    (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    (re.compile("[0-9a-f]+"), 0, 32),
]


def expected(text):
    return sorted((m.start(), rule, m.end()) for rule, (pattern, group, least) in enumerate(PATTERNS)
                  for m in pattern.finditer(text) if len(m.group(group)) >= least)


def test_spans_equal_regular_expressions():
    # Credentials made up for the test.
    parts = ["password", "secret", "Token", "api_key", "apikey", " ", "  ", "=", ":", '"', "'", "AKIA", "ABCDEFGH12",
             "0123456789abcdef", "\n", "-", ".", "x", "passwd", ","]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(4000)]
    found = []
    for _, _, data, offsets in text_slices(pa.array(texts), 50_000):
        found += find_spans(data, offsets, BASE_RULES + MORE_RULES)
    assert [[s for s in spans if s[1] < 3] for spans in found] == [expected(t) for t in texts]
    assert sum(map(bool, found)) > 500


def test_every_one_of_many_rules_counts():
    # Made-up markers, one rule each.
    rules = tuple(Rule(f"kind{k}", f"m{chr(97 + k)}:", "[0-9]", least=2) for k in range(20))
    _, _, data, offsets = next(text_slices(pa.array([" ".join(f"m{chr(97 + k)}:123" for k in range(20))]), 1000))
    assert [rule for _, rule, _ in find_spans(data, offsets, rules)[0]] == list(range(20))


def test_automaton_is_minimal_and_anchored():
    machine = compile_rules([("a{2}b|cb", False)], search=False)
    assert len(machine.step) == 5  # start, after a, after aa or c, end, dead
    state = 0
    for byte in b"aab":
        state = machine.step[state, byte]
    assert machine.accepts[state] == 1


def test_odd_rows_and_code_points(spark):
    # Credentials made up for the test.
    rows = [(1, None), (2, ""), (3, "é password: abcdefgh é"), (3, "é password: abcdefgh é"), (None, "ghp_" + "a1B2" * 9)]
    got = {(r.doc_id, r.spans) for r in scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, ""), (2, ""), (3, "assign:2:20"), (None, "code_host:0:40")}
    assert scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0

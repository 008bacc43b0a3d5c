r"""Formatting conversations for training, token by token.

A turn reads ``### role: text</turn>`` and a line break. The three control strings are reserved
ids that are spliced between separately encoded segments, so nothing in a text can become one.
In the rendered text, control strings that occur in a role or text are escaped: the backslashes
before one are doubled and one is added; those at the end of a segment are doubled.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Control strings: before a role, between role and text, behind a text.
CONTROLS = ("### ", ": ", "</turn>\n")
_ESCAPED = re.compile(r"(\\*)(### |: |</turn>|\Z)")
_TURNS = 512


def escape(text: str) -> str:
    """Text in which no control string stands free."""
    return _ESCAPED.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return _ESCAPED.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


@lru_cache(maxsize=2)
def _tokenizer(spec: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


def _read(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def encode_turns(turns: DataFrame, tokenizer_file: str, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Format each row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``turn``, ``token_ids`` (array) and ``loss`` (array of the same length, 1
    where a token counts for training: the text of roles in ``learn``). The reserved ids follow
    the tokenizer's own. Null roles and texts are empty. The tokenizer must be lossless.
    """
    spec = _read(tokenizer_file)

    def run(batches):
        tokenizer = _tokenizer(spec)
        begin, say, end = (tokenizer.get_vocab_size() + k for k in range(3))
        for batch in batches:
            for start in range(0, batch.num_rows, _TURNS):
                part = batch.slice(start, _TURNS)
                roles, texts = ([x or "" for x in part.column(c).to_pylist()] for c in (2, 3))
                encoded = [e.ids for e in tokenizer.encode_batch([escape(x) for x in roles + texts],
                                                                 add_special_tokens=False)]
                ids, lengths, marks = [], [], []
                for role, head, body in zip(roles, encoded, encoded[len(roles):]):
                    at = len(ids) + len(head) + 2
                    ids += [begin, *head, say, *body, end]
                    lengths.append(len(head) + len(body) + 3)
                    if role in learn:
                        marks += [(at, 1), (at + len(body), -1)]
                change = np.zeros(len(ids) + 1, np.int8)
                for at, sign in marks:
                    change[at] += sign
                offsets = pa.array(np.cumsum([0, *lengths]), pa.int32())
                loss = np.cumsum(change[:-1], dtype=np.int8)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(loss, pa.int8()))],
                    ["conv_id", "turn", "token_ids", "loss"])

    kinds = {f.name: f.dataType.simpleString() for f in turns.schema}
    return turns.select("conv_id", "turn", "role", "text").mapInArrow(
        run, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, token_ids array<int>, loss array<tinyint>")


class _Summary:
    """What one conversation says, read back turn by turn."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss = conv_id, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, role: str, text: str, learned: str) -> None:
        self.n_turns += 1
        self.turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        learned = unescape(learned)
        self.loss.update(learned.encode())
        self.loss_chars += len(learned)
        self.formatted_chars += len(role) + len(text) + sum(map(len, CONTROLS))

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.formatted_chars)


def read_conversations(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Read encoded turns back; one row per conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text, line break per turn),
    ``loss_chars`` and ``loss_sha256`` (all text under the loss mask) and ``formatted_chars`` (length
    of the rendered conversation). Turns go by number, nulls first; turns with the same number go by
    their tokens, so the result doesn't depend on how rows arrive. Rows without a ``conv_id`` are one
    conversation. Turns stream past, and a task holds one batch of them however long a conversation is.
    """
    spec = _read(tokenizer_file)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches):
        tokenizer = _tokenizer(spec)
        reserved, current = tokenizer.get_vocab_size(), None
        kind = None
        for batch in batches:
            kind, done = batch.column(0).type, []
            ids, loss = (batch.column(c).to_pylist() for c in (1, 2))
            segments = []
            for tokens, mask in zip(ids, loss):
                say = tokens.index(reserved + 1)
                segments += [tokens[1:say], tokens[say + 1:-1], [t for t, m in zip(tokens, mask) if m]]
            texts = tokenizer.decode_batch(segments, skip_special_tokens=False)
            for k, conv_id in enumerate(batch.column(0).to_pylist()):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = _Summary(conv_id)
                current.add(*texts[3 * k:3 * k + 3])
            if done:
                yield _rows(done, names, kind)
        if current is not None:
            yield _rows([current.row()], names, kind)

    kind = encoded.schema["conv_id"].dataType.simpleString()
    return (encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "token_ids")
            .select("conv_id", "token_ids", "loss").mapInArrow(
                run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                     "formatted_chars long"))


def _rows(rows: list[tuple], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    first, *others = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(first, kind), *map(pa.array, others)], names)

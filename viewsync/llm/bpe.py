"""Byte-pair encoding by walking the trie of distinct words.

The encoding of a word is fixed by its last token and the encoding of what comes before, and
that token depends on the prefix alone. So distinct words are visited in sorted order, which is
the depth-first order of their trie: the states of a prefix are computed once and reused by
every word below it. Texts are then put together from the encodings of their words.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewsync.llm.text_batches import text_slices

#: Encoded pieces of text that a worker keeps; it starts anew beyond that. Results don't depend on it.
_KEPT_PIECES = 600_000
#: Bytes of text whose words are sorted together; the more, the more prefixes they share.
_SLICE_BYTES = 6 << 20


class WordEncoder:
    """Encodes with the merges of a tokenizer whose words end in a suffix (as ``</w>``)."""

    def __init__(self, tokenizer_json: str):
        import json

        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.library = Tokenizer.from_str(tokenizer_json)
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): r for r, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]  # the rest is named from 256 on
        self.byte_names = {b: 256 + n for n, b in enumerate(sorted(set(range(256)) - set(shown)))}
        self.names = {i: t for t, i in (*self.ids.items(), *self.special.items())}
        self.reach: dict[str, int] = {}  # last two characters of a prefix or word: longest token that ends so
        for token in self.ids:
            length = len(self._symbols(token))
            end = token[max(0, length - 2):]
            self.reach[end] = max(self.reach.get(end, 0), length)
        self.beside: dict[tuple[str | None, str], bool] = {}
        self.pieces: dict[bytes, bytes] = {}

    def _symbols(self, token: str) -> list[str]:
        if self.suffix and token.endswith(self.suffix) and token != self.suffix:
            body = token.removesuffix(self.suffix)
            return [*body[:-1], body[-1] + self.suffix]
        return list(token)

    def _merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges in order of rank, leftmost first."""
        ranks, none = self.ranks.get, len(self.ranks)
        order = [ranks(pair, none) for pair in zip(symbols, symbols[1:])]
        while order and (rank := min(order)) < none:
            at = order.index(rank)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            del order[at]
            for k in (at - 1, at):
                if 0 <= k < len(order):
                    order[k] = ranks((symbols[k], symbols[k + 1]), none)
        return symbols

    def _stays(self, before: str | None, token: str) -> bool:
        """Whether merging leaves ``token`` whole behind the token ``before``, or at the start of a word."""
        tokens = [token] if before is None else [before, token]
        stays = self._merged([c for t in tokens for c in self._symbols(t)]) == tokens
        self.beside[before, token] = stays
        return stays

    def _last_token(self, text: str, states: list[str | None], suffix: str) -> str:
        """The last token of ``text``; ``states[n]`` is that of its first ``n`` characters."""
        n, ids, beside = len(text), self.ids, self.beside
        for start in range(max(0, n - self.reach.get(text[-2:] + suffix, 1)), n):
            token = text[start:] + suffix
            if token in ids:
                stays = beside.get((states[start], token))
                if stays or stays is None and self._stays(states[start], token):
                    return token
        raise ValueError(f"no token ends {text!r}")

    def encode_words(self, words) -> dict[str, list[int]]:
        """Token ids of distinct words, given as the tokenizer's byte characters."""
        found, states, previous = {}, [None], ""
        for word in sorted(words):
            body = word[:-1]
            shared = len(os.path.commonprefix((body, previous)))
            del states[shared + 1:]
            for n in range(shared + 1, len(body) + 1):
                states.append(self._last_token(word[:n], states, ""))
            previous = body
            token, end, ids = self._last_token(word, states, self.suffix), len(word), []
            length = len(token) - len(self.suffix)
            while True:
                ids.append(self.ids[token])
                end -= length
                if not end:
                    break
                token = states[end]
                length = len(token)
            found[word] = ids[::-1]
        return found

    def _split(self, piece: bytes) -> list[str | int]:
        """Words of a piece between white space, and ids of the special tokens in it, by the library's own rules."""
        text, parts = piece.decode(), []
        for k, part in enumerate(self.split_special.split(text) if self.split_special else [text]):
            if k % 2:
                parts.append(self.special[part])
            elif part:
                part = self.library.normalizer.normalize_str(part) if self.library.normalizer else part
                parts += [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(part)]
        return parts

    def _learn(self, pieces: set[bytes]) -> None:
        """Add the encodings of new pieces.

        Most are letters with at most a few signs behind. Letters are one word to the tokenizer, and signs
        make words of their own, so both parts are encoded once and put together. All else goes through the library.
        """
        ends = {piece: piece.rstrip(b".,!?;:|") for piece in pieces}
        ends = {piece: body for piece, body in ends.items() if body != piece and body.decode().isalpha()}
        signs = {piece[len(body):] for piece, body in ends.items()}
        new = (pieces - ends.keys() | set(ends.values()) | signs).difference(self.pieces)
        letters = [piece for piece in new if piece.decode().isalpha()]
        text = b" ".join(letters).decode()
        normal = self.library.normalizer.normalize_str(text) if self.library.normalizer else text
        split = {piece: [word.encode().decode("latin-1").translate(self.byte_names)]
                 for piece, word in zip(letters, normal.split(" ")) if word.isalpha()}
        split |= {piece: self._split(piece) for piece in new - split.keys()}
        ids = self.encode_words({word for parts in split.values() for word in parts if isinstance(word, str)})
        for piece, parts in split.items():
            flat = [i for part in parts for i in (ids[part] if isinstance(part, str) else (part,))]
            self.pieces[piece] = pack(f"<{len(flat)}I", *flat)
        for piece, body in ends.items():
            self.pieces[piece] = self.pieces[body] + self.pieces[piece[len(body):]]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers."""
        split = [text.split() for text in texts]
        if len(self.pieces) > _KEPT_PIECES:
            self.pieces = {}
        if len(self.beside) > _KEPT_PIECES:
            self.beside = {}
        self._learn(set().union(*split).difference(self.pieces))
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> str:
        """The text that the tokenizer gives back: without a decoder, its tokens with spaces between."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def tokenize(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
             decoded: bool = False) -> DataFrame:
    """Encode every whole text; one row per row of ``docs``.

    Returns ``doc_id``, ``n_tokens`` and ``token_ids``, the ids packed as little-endian unsigned
    32-bit integers, and with ``decoded`` the text decoded from them. Null and empty texts have
    no tokens. ``tokenizer_file`` is a tokenizers JSON file that the calling process can read;
    its white space separates words and is dropped. No row is shuffled.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    names = ["doc_id", "n_tokens", "token_ids"] + ["decoded"] * decoded

    def run(batches):
        encoder = _encoder(spec)
        for batch in batches:
            ids = batch.column(0)
            for first, last, data, offsets in text_slices(batch.column(1), _SLICE_BYTES):
                raw, ends = data.tobytes(), offsets.tolist()
                packed = encoder.encode([raw[a:b] for a, b in zip(ends, ends[1:])])
                columns = [ids.slice(first, last - first), pa.array([len(p) // 4 for p in packed], pa.int64()),
                           pa.array(packed, pa.binary())]
                if decoded:
                    columns.append(pa.array(map(encoder.decode, packed), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"doc_id {id_type}, n_tokens long, token_ids binary" + ", decoded string" * decoded)

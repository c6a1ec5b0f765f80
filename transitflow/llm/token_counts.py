"""Exact token counts of texts, at their end and at every prefix.

The tokenizer never merges across white space, so the count at the end of each
piece between white space is the count at the end of the piece before plus the
tokens of the piece. These sums are built once for a text and answer where a
token budget runs out. Inside a word, a table holds for every prefix its last
token and how many there are: a token extends a shorter prefix's encoding
exactly if the merges keep it apart from that one's last token. So a word costs
time in proportion to its length, however long it is. Each distinct piece is
encoded once per task, by the tokenizer's own library.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from transitflow.llm.rows import measured

#: Pieces whose counts a task remembers before it starts afresh.
REMEMBERED = 1_000_000


#: Words of up to so many characters have each prefix encoded by the library; longer ones never are contractions.
SHORT_WORD = 16


class Merges:
    """Byte-pair merges of a tokenizer with marks at word ends."""

    def __init__(self, model: dict):
        self.end = model["end_of_word_suffix"]
        self.rank = {tuple(pair.split(" ") if isinstance(pair, str) else pair): i for i, pair in enumerate(model["merges"])}
        self.tokens = set(model["vocab"])
        self.longest = max(len(token.removesuffix(self.end)) for token in self.tokens)
        self._apart: dict[tuple[str, str], bool] = {}

    def _characters(self, token: str) -> list[str]:
        """What a token is merged from; the end mark belongs to the last character."""
        plain = token.removesuffix(self.end) or token
        return [*plain[:-1], plain[-1] + token[len(plain) :]]

    def apart(self, left: str, right: str) -> bool:
        """Whether the text of two neighbouring tokens is encoded as these two."""
        if (left, right) not in self._apart:
            parts = self._characters(left) + self._characters(right)
            while True:
                ranks = [self.rank.get(pair, len(self.rank)) for pair in zip(parts, parts[1:])]
                first = min(ranks, default=len(self.rank))
                if first == len(self.rank):
                    break
                at = ranks.index(first)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._apart[left, right] = parts == [left, right]
        return self._apart[left, right]

    def prefix_counts(self, word: str) -> list[int]:
        """Tokens of each prefix of a word, from none to all of its characters, as if the word ended there."""
        last, inner, whole = [""], [0], [0]
        for end in range(1, len(word) + 1):
            for mark, counts in (("", inner), (self.end, whole)):
                for start in range(max(0, end - self.longest), end):
                    token = word[start:end] + mark
                    if token in self.tokens and (not start or self.apart(last[start], token)):
                        break
                counts.append(inner[start] + 1)
                if not mark:
                    last.append(token)
        return whole


class PrefixCounter:
    """Token counts under a tokenizer definition (the JSON text of the ``tokenizers`` library).

    The definition must drop white space, as those with word-end marks do.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._tokenizer, self._known = None, {}

    def __reduce__(self):
        return PrefixCounter, (self.definition,)

    @property
    def tokenizer(self):
        if self._tokenizer is None:
            # Spark runs one task per core; more threads would compete with other tasks.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self._tokenizer = Tokenizer.from_str(self.definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer

    def piece_counts(self, pieces: list[str]) -> np.ndarray:
        """Tokens of each piece."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = [p for p in pieces if p not in self._known]
        for i in range(0, len(new), 50_000):
            part = new[i : i + 50_000]
            self._known.update(zip(part, map(len, self.tokenizer.encode_batch_fast(part, add_special_tokens=False))))
        return np.fromiter(map(self._known.__getitem__, pieces), dtype=np.int64, count=len(pieces))

    @cached_property
    def merges(self) -> Merges:
        return Merges(json.loads(self.definition)["model"])

    def prefix_counts(self, word: str) -> np.ndarray:
        """Tokens of each prefix of ``word``, from none to all of its characters; white space only separates words."""
        characters = [self.tokenizer.normalizer.normalize_str(c) for c in word]
        # A character that is written as several can split the word.
        if len(word) <= SHORT_WORD or unicodedata.normalize("NFC", word) != word or any(len(c) > 1 for c in characters):
            return np.array([len(e) for e in self.tokenizer.encode_batch_fast([word[:k] for k in range(len(word) + 1)], add_special_tokens=False)])
        from tokenizers.pre_tokenizers import ByteLevel

        (written, _), = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str("".join(characters))
        ends = np.cumsum([0, *(len(c.encode()) for c in characters)])
        return np.array(self.merges.prefix_counts(written))[ends]

    def room_in(self, piece: str, budget: int) -> int:
        """Characters of the longest prefix of ``piece`` with at most ``budget`` tokens; the piece has more."""
        found = self.tokenizer.encode(piece, add_special_tokens=False)
        # The count is exact where the tokenizer splits; only the word across the budget is looked into.
        words = found.word_ids
        first = max((i for i in range(1, budget + 1) if words[i] is None or words[i] != words[i - 1]), default=0)
        start = found.offsets[first][0] if budget else 0
        end = max(e for (_, e), w in zip(found.offsets[first:], words[first:]) if w == words[first])
        return start + int(np.flatnonzero(self.prefix_counts(piece[start:end])[:-1] <= budget - first)[-1])

    def __call__(self, texts: pa.Array, budget: int) -> list[pa.Array]:
        """Bytes and tokens of each text, and the characters of its longest prefix within ``budget`` tokens."""
        texts = texts.fill_null("")
        split = pc.ascii_split_whitespace(texts)
        firsts = split.offsets.to_numpy().astype(np.int64)
        pieces = split.flatten().dictionary_encode()
        each = self.piece_counts(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()] if len(pieces) else np.zeros(0, np.int64)
        upto = np.concatenate([[0], np.cumsum(each)])
        firsts = firsts - firsts[0]
        totals = upto[firsts[1:]] - upto[firsts[:-1]]
        fits = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        for i in np.flatnonzero(totals > budget):
            over = int(np.searchsorted(upto, upto[firsts[i]] + budget, "right")) - 1
            text, k = texts[int(i)].as_py(), over - int(firsts[i])
            start = _piece_start(text, k)
            fits[i] = start + self.room_in(pieces.dictionary[pieces.indices[over].as_py()].as_py(), int(upto[firsts[i]] + budget - upto[over]))
        return [pc.binary_length(texts).cast(pa.int64()), pa.array(totals), pa.array(fits)]


def _piece_start(text: str, k: int) -> int:
    """Character at which piece ``k`` of a text begins; white space at its ends bounds empty pieces."""
    at, inside = 0, not (text and text[0] in " \t\n\v\f\r")
    if k == 0:
        return 0
    for at, char in enumerate(text):
        space = char in " \t\n\v\f\r"
        if inside and space:
            inside = False
        elif not inside and not space:
            inside, k = True, k - 1
            if k == 0:
                return at
    return len(text)


def count_tokens(df: DataFrame, tokenizer_file: str, budget: int, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``(row, n_bytes, n_tokens, fit_chars)`` for every row; a null text counts as empty.

    Counts are those of the tokenizer's library for the whole text, without
    tokens added at its ends. ``fit_chars`` is the length of the longest prefix
    with at most ``budget`` tokens. The file is read once and sent to the
    tasks, so executors need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        counter = df.sparkSession.sparkContext.broadcast(PrefixCounter(file.read()))
    return measured(df, text, lambda texts: counter.value(texts, budget), "n_bytes long, n_tokens long, fit_chars long", keep)

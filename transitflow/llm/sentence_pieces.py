"""Encoding and decoding with merge-type SentencePiece vocabularies.

A text starts as single characters. An agenda holds all neighbours that form a
piece of the vocabulary, best score first and leftmost among equals; the top
pair is joined and its new neighbours enter the agenda, until none is left.
Pieces never continue across the start of a word, so each distinct word is
segmented once and remembered. The sentencepiece library checks every newly
segmented word; its answer counts where the two differ.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from transitflow.llm.rows import measured

#: Mark that stands for a space in pieces.
SPACE = "▁"
#: Characters of words that a task remembers before it starts afresh.
REMEMBERED_CHARACTERS = 10_000_000
#: Longest word whose agenda is a plain list; searching one takes time with the square of the length.
LISTED_CHARACTERS = 100


class PieceCoder:
    """Codes texts with the model whose file content is ``model``: merge type, with bytes for unknown characters."""

    def __init__(self, model: bytes):
        self.model = model
        self._processor = None

    def __reduce__(self):
        return PieceCoder, (self.model,)

    @property
    def processor(self):
        """The library's own coder; made where it is used, as it does not travel to other processes."""
        if self._processor is None:
            from sentencepiece import SentencePieceProcessor

            self._processor = found = SentencePieceProcessor(model_proto=self.model)
            ids = range(len(found))
            self._bytes = [i for i in ids if found.is_byte(i)]
            if len(self._bytes) != 256:
                raise ValueError("the vocabulary has no pieces for single bytes")
            plain = [i for i in ids if not (found.is_byte(i) or found.is_control(i) or found.is_unknown(i) or found.is_unused(i))]
            self._ids = {found.id_to_piece(i): i for i in plain}
            self._rank = {found.id_to_piece(i): -found.get_score(i) for i in plain}
            across = any(SPACE in piece.lstrip(SPACE) for piece in self._ids)
            self._words = re.compile(".+" if across else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", re.DOTALL)
            # Most models put a space before each text.
            self._prefix = SPACE if found.normalize("a").startswith(SPACE) else ""
            self._forget()
        return self._processor

    def _forget(self) -> None:
        self._known, self._held = {}, 0

    def segment(self, word: str) -> list[str]:
        """Pieces of a normalised word; characters that the vocabulary lacks stay single."""
        self.processor
        return self._segment_listed(word) if len(word) <= LISTED_CHARACTERS else self._segment_heaped(word)

    def _segment_listed(self, word: str) -> list[str]:
        """The agenda as a list with the score of each piece and its right neighbour, which suits most words."""
        rank, never = self._rank.get, inf
        pieces = list(word)
        agenda = [rank(left + right, never) for left, right in zip(word, word[1:])]
        while agenda:
            best = min(agenda)
            if best == never:
                break
            i = agenda.index(best)
            del agenda[i]
            joined = pieces[i] + pieces.pop(i + 1)
            pieces[i] = joined
            if i < len(agenda):
                agenda[i] = rank(joined + pieces[i + 1], never)
            if i:
                agenda[i - 1] = rank(pieces[i - 1] + joined, never)
        return pieces

    def _segment_heaped(self, word: str) -> list[str]:
        """The agenda as a heap, for words of any length."""
        # A piece is known by where it starts: where it ends (0 once it joined the one before), and the one before.
        ends, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        rank = self._rank.get
        pairs = ((rank(word[i : i + 2]), i, i + 1, i + 2) for i in range(len(word) - 1))
        agenda = [pair for pair in pairs if pair[0] is not None]
        heapify(agenda)
        while agenda:
            _, left, right, end = heappop(agenda)
            if ends[left] != right or ends[right] != end:
                continue
            ends[left], ends[right] = end, 0
            if end < len(word):
                before[end] = left
                score = rank(word[left : ends[end]])
                if score is not None:
                    heappush(agenda, (score, left, end, ends[end]))
            if before[left] >= 0:
                score = rank(word[before[left] : end])
                if score is not None:
                    heappush(agenda, (score, before[left], left, end))
        return [word[start:end] for start, end in enumerate(ends) if end]

    def word_ids(self, word: str) -> list[int]:
        """Ids of a normalised word's pieces."""
        pieces = self.segment(word)
        ids = list(map(self._ids.get, pieces))
        if None in ids:
            spelled = ([self._bytes[b] for b in piece.encode()] if known is None else [known] for piece, known in zip(pieces, ids))
            ids = list(chain.from_iterable(spelled))
        return ids

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Ids of each text, the end id last."""
        words = [self._words.findall(text) for text in self.processor.normalize(list(texts))]
        if self._held > REMEMBERED_CHARACTERS:
            self._forget()
        # Subtracting the known words as a set would walk through all of them.
        new = [word for word in set().union(*words) if word not in self._known]
        checks = self.processor.encode([word.removeprefix(self._prefix).replace(SPACE, " ") for word in new], num_threads=1)
        for word, check in zip(new, checks):
            ids = self.word_ids(word)
            # The library cannot be shown a single space on its own.
            if check and check != ids:
                ids = check
            # As bytes, the ids of a text's words are joined in one go.
            self._known[word] = array("i", ids).tobytes()
        self._held += sum(map(len, new))
        end = array("i", [self.processor.eos_id()]).tobytes()
        return [np.frombuffer(b"".join(map(self._known.__getitem__, text)) + end, np.int32) for text in words]

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        """Ids of each text, and the text that they decode to."""
        texts, ids, decoded = texts.fill_null("").to_pylist(), [], []
        # A few at a time, as lists of words and numbers take far more memory than texts.
        for i in range(0, len(texts), 100):
            part = self.encode(texts[i : i + 100])
            decoded += self.processor.decode([found.tolist() for found in part], num_threads=1)
            ids += part
        ends = np.cumsum([0, *map(len, ids)])
        flat = np.concatenate([np.zeros(0, np.int32), *ids])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32())), pa.array(decoded, pa.string())]


def code_texts(df: DataFrame, model_file: str, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``(row, ids, decoded)`` for every row: the ids of the whole text with an end id, and what they decode to.

    A null text counts as empty and has the end id alone. Strings of control
    pieces inside a text are ordinary text. The model file is read once and sent
    to the tasks, so executors need no copy of it.
    """
    with open(model_file, "rb") as file:
        coder = df.sparkSession.sparkContext.broadcast(PieceCoder(file.read()))
    return measured(df, text, lambda texts: coder.value(texts), "ids array<int>, decoded string", keep)

"""Tokenising many texts by encoding each distinct space-separated unit once.

Byte-level BPE never merges across a space that a visible character follows,
so the ids of a text are the ids of its units in order. Units repeat heavily
across texts; a worker keeps the ids of those it has seen (up to a limit) and
assembles the ids of whole texts by array indexing.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa

_UNSAFE_SPACE = re.compile(r" (?:\s|\Z)")

# Texts are handled in slices of about this many characters, which bounds the
# memory of a worker whatever the number and length of the texts in a batch.
SLICE_CHARS = 2_000_000
# Strings that go to the tokenizers library as one text: it takes longer for each word of a long text.
TOGETHER = 50

Held = TypeVar("Held")
_HELD: dict[str, Any] = {}


def tokenizer_file(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or the vocabulary file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's content, a fixed size that is safe to send to every worker."""
    return Path(tokenizer_file(path)).read_text(encoding="utf-8")


def strings(column: pa.Array) -> Iterator[str | None]:
    """The strings of ``column`` one by one, so that a whole batch never stands in memory twice."""
    return (s.as_py() for s in column)


def text_slices(texts: Iterable[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Runs of consecutive texts of about ``limit`` characters, with the index of the first; null counts as empty."""
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        run.append(text or "")
        size += len(run[-1])
        if size >= limit:
            yield start, run
            start, size, run = i + 1, 0, []
    if run:
        yield start, run


def take_ranges(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenation of ``values[s:s + n]`` over all (s, n)."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


class UnitEncoder:
    """Ids of whole texts, given a function that encodes a list of short strings.

    ``encode_strings`` returns the ids of all strings in one array and the
    number of ids of each. ``special`` maps the added tokens, which texts may
    contain literally, to their ids. Most units occur once only, so a worker
    that holds more than ``max_units``, about 120 MB, keeps those it has met
    again.
    """

    def __init__(self, encode_strings: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 special: dict[str, int], max_units: int = 500_000):
        self._encode_strings = encode_strings
        self._special = special
        self._split_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._max_units = max_units
        self._index = _Numbers()
        self._ids = np.zeros(0, np.int32)
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)
        self._met = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Keeps the units met most often, half of ``max_units`` at most, and none that was met only once."""
        kept = np.argsort(-self._met, kind="stable")[:self._max_units // 2]
        kept = kept[self._met[kept] > 1]
        keys = list(self._index)
        self._index = _Numbers((keys[i], number) for number, i in enumerate(kept.tolist()))
        self._ids = take_ranges(self._ids, self._starts[kept], self._lengths[kept])
        self._lengths = self._lengths[kept]
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._met = np.ones(len(kept), np.int64)

    def _units(self, text: str) -> list:
        """Keys of the units of a text: str for one after a space, (str,) for one without, int for an added token."""
        if any(token in text for token in self._special):
            parts = self._split_special.split(text)
            keys = [[self._special[p]] if i % 2 else self._plain_units(p) for i, p in enumerate(parts)]
            return list(chain.from_iterable(keys))
        return self._plain_units(text)

    @staticmethod
    def _plain_units(text: str) -> list:
        if not text:
            return []
        units = text.split(" ")
        if _UNSAFE_SPACE.search(text):
            joined = [[units[0]]]
            for unit in units[1:]:
                if not unit or unit[0].isspace():
                    joined[-1].append(unit)
                else:
                    joined.append([unit])
            units = [" ".join(parts) for parts in joined]
        units[0] = (units[0],)
        return units

    def _learn(self, keys: list) -> None:
        strings = ["" if isinstance(k, int) else k[0] if isinstance(k, tuple) else " " + k for k in keys]
        ids, lengths = self._encode_strings(strings)
        added = np.flatnonzero([isinstance(k, int) for k in keys])
        ids = np.insert(ids, (np.cumsum(lengths))[added], [keys[i] for i in added])
        lengths = lengths.astype(np.int64)
        lengths[added] = 1
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, ids.astype(np.int32)])

    def _look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all units of ``texts`` in order, and the number of units of each text."""
        if len(self._index) > self._max_units:
            self._forget()
        units = [self._units(t) for t in texts]
        counts = np.fromiter(map(len, units), np.int64, len(units))
        known = len(self._index)
        index = np.fromiter(map(self._index.__getitem__, chain.from_iterable(units)), np.int64, int(counts.sum()))
        if len(self._index) > known:
            self._learn(list(islice(self._index, known, None)))
        self._met = np.bincount(index, minlength=len(self._index)) + np.pad(self._met, (0, len(self._index) - known))
        return index, counts

    @staticmethod
    def _sums(lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        before = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum(counts)
        return before[ends] - before[ends - counts]

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of ids of each text, without putting the ids together."""
        index, counts = self._look_up(texts)
        return self._sums(self._lengths[index], counts)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and the number of ids of each text."""
        index, counts = self._look_up(texts)
        lengths = self._lengths[index]
        return take_ranges(self._ids, self._starts[index], lengths), self._sums(lengths, counts)


def _library_ids(tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``texts`` in order, and the number of ids of each text."""
    found = []
    for at in range(0, len(texts), 1000):
        found += [np.array(e.ids, np.int32) for e in tokenizer.encode_batch_fast(texts[at:at + 1000], add_special_tokens=False)]
    return np.concatenate([np.zeros(0, np.int32), *found]), np.fromiter(map(len, found), np.int64, len(found))


def library_encoder(vocabulary: str) -> UnitEncoder:
    """Encoder backed by the ``tokenizers`` library."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
    tokenizer = Tokenizer.from_str(vocabulary)

    line_end = tokenizer.encode("\n", add_special_tokens=False).ids

    def lines_in(string: str) -> int:
        """The number of lines of a string without other white space than single line ends and a first space, else 0."""
        lines = string.split()
        return len(lines) if "\n".join(lines) == (string[1:] if string[:1] == " " else string) else 0

    def encode_strings(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Such strings go to the library many at a time, parted by line ends: a line end is a token of its own there,
        # so it parts their ids.
        lines = np.fromiter(map(lines_in, strings), np.int64, len(strings))
        if len(line_end) != 1:
            lines[:] = 0
        together, alone = np.flatnonzero(lines), np.flatnonzero(lines == 0)
        some = [strings[i] for i in together]
        texts = ["\n".join(some[at:at + TOGETHER]) + "\n" for at in range(0, len(some), TOGETHER)]
        lengths = np.zeros(len(strings), np.int64)
        ids = _library_ids(tokenizer, texts)[0]
        ends = np.flatnonzero(ids == line_end)[np.cumsum(lines[together]) - 1]
        lengths[together] = np.diff(ends, prepend=-1) - 1
        rest, lengths[alone] = _library_ids(tokenizer, [strings[i] for i in alone])
        at = np.concatenate([together, alone])
        starts = np.empty(len(strings), np.int64)
        starts[at] = np.cumsum(lengths[at]) - lengths[at]
        return take_ranges(np.concatenate([np.delete(ids, ends), rest]), starts, lengths), lengths

    return UnitEncoder(encode_strings, special_tokens(json.loads(vocabulary)), max_units=1_000_000)


def let_go() -> None:
    """Drops what an earlier run has left in this worker, for steps that hold nothing themselves."""
    if _HELD:
        _HELD.clear()
        gc.collect()  # encoders refer to themselves, so they would stay for a long while


def held_for_run(run: str, make: Callable[[], Held]) -> Held:
    """What ``make`` returns, shared by the tasks that a worker does for one ``run`` of a job.

    Later tasks of the run find what earlier ones have learnt. A worker outlives
    a job and holds one such object at a time, so the next run lets go of the last.
    """
    if run not in _HELD:
        let_go()
        _HELD[run] = make()
    return _HELD[run]


def special_tokens(vocabulary: dict) -> dict[str, int]:
    """Added tokens of a tokenizer file and their ids."""
    return {t["content"]: t["id"] for t in vocabulary["added_tokens"]}

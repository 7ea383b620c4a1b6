"""Byte-level BPE encoding and decoding with array operations.

The symbols of many words lie in one flat array. A merge round looks up every
changed pair of neighbours by binary search over the sorted keys of all known
pairs, finds the lowest rank in each word and merges all its occurrences at
once. A merge only creates pairs of higher rank, so the result is that of
merging one pair at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tillcast.llm.units import UnitEncoder, held_for_run, read_vocabulary, special_tokens, take_ranges, text_slices
from tillcast.sources.tables import table_path

_NONE = np.iinfo(np.int32).max

# The byte-level vocabularies' rule for cutting text into words: contractions, letters, digits and other signs
# with the space before them, and white space.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# From this character on, Unicode versions disagree on which characters are letters; the tokenizer's own tables decide.
_NEWER_SCRIPTS = "\u0530"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in ascending order.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(own)]
    return {**{chr(b): b for b in own}, **{chr(256 + i): b for i, b in enumerate(rest)}}


class ByteBpe:
    """A byte-level BPE vocabulary read from a tokenizer file."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        content = json.loads(vocabulary)
        ids = content["model"]["vocab"]
        special = special_tokens(content)
        alphabet = byte_alphabet()
        self._size = max([*ids.values(), *special.values()]) + 1
        merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        keys = np.array([ids[a] * self._size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order.astype(np.int32)
        self._merged = np.array([ids[a + b] for a, b in merges], np.int32)
        self._symbols = np.array([ids[c] for c, _ in sorted(alphabet.items(), key=lambda x: x[1])], np.int32)
        pieces = [b""] * self._size
        for token, i in ids.items():
            pieces[i] = bytes(alphabet[c] for c in token)
        for token, i in special.items():
            pieces[i] = token.encode()
        self._piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self._piece_lengths = np.fromiter(map(len, pieces), np.int64, self._size)
        self._piece_starts = np.cumsum(self._piece_lengths) - self._piece_lengths
        self._pre_tokenizer = Tokenizer.from_str(vocabulary).pre_tokenizer
        self.encoder = UnitEncoder(self._encode_strings, special)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self._size + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], _NONE)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges the symbols of words (each of at least one symbol) to the end; returns ids and ids per word."""
        word = np.repeat(np.arange(len(lengths)), lengths)
        ranks = np.full(len(symbols), _NONE, np.int32)
        inner = np.flatnonzero(word[1:] == word[:-1])
        ranks[inner] = self._pair_ranks(symbols[inner], symbols[inner + 1])
        done_word, done_symbols = [], []
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(first, len(word)))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), sizes)
            finished = lowest == _NONE
            if finished.any():
                done_word.append(word[finished])
                done_symbols.append(symbols[finished])
                going = ~finished
                symbols, word, ranks, lowest = symbols[going], word[going], ranks[going], lowest[going]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == lowest)
            # Equal pairs can overlap only in a run of one symbol: every second one merges.
            run_start = np.concatenate([[True], np.diff(at) > 1])
            position = np.arange(len(at))
            at = at[(position - np.maximum.accumulate(np.where(run_start, position, 0))) % 2 == 0]
            symbols[at] = self._merged[ranks[at]]
            ranks[at] = ranks[at + 1]  # marks whether the word goes on after the pair
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            now = at - np.arange(len(at))
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            touched = np.zeros(len(symbols), bool)
            touched[now] = True
            touched[now[now > 0] - 1] = True
            touched[-1] = False
            changed = np.flatnonzero(touched)
            same = word[changed] == word[changed + 1]
            ranks[now] = _NONE
            ranks[changed] = _NONE
            changed = changed[same]
            ranks[changed] = self._pair_ranks(symbols[changed], symbols[changed + 1])
        if not done_word:
            return np.zeros(0, np.int32), np.zeros(len(lengths), np.int64)
        word, symbols = np.concatenate(done_word), np.concatenate(done_symbols)
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(lengths))

    def _words(self, string: str) -> list[str]:
        if string.isascii() or max(string) < _NEWER_SCRIPTS:
            return WORDS.findall(string)
        return [string[a:b] for _, (a, b) in self._pre_tokenizer.pre_tokenize_str(string)]

    def _encode_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = [self._words(s) for s in strings]
        per_string = np.fromiter(map(len, words), np.int64, len(words))
        flat = [w.encode() for ws in words for w in ws]
        letters = np.frombuffer(b"".join(flat), np.uint8)
        ids, lengths = self.merge(self._symbols[letters], np.fromiter(map(len, flat), np.int64, len(flat)))
        before = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        ends = np.cumsum(per_string)
        return ids, before[ends] - before[ends - per_string]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and the number of ids of each text."""
        return self.encoder.encode(texts)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """The texts of consecutive runs of ``ids``; bytes that are not UTF-8 become replacement characters."""
        sizes = self._piece_lengths[ids]
        data = take_ranges(self._piece_bytes, self._piece_starts[ids], sizes).tobytes()
        before = np.concatenate([[0], np.cumsum(sizes)])
        ends = np.cumsum(lengths)
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(before[ends - lengths], before[ends])]


def encode_and_decode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every text (null counts as empty) and the text decoded from them.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``, one row per row of ``docs``; other columns are ignored.
    Repeated rows are encoded each on their own, and an empty table gives no rows.
    ``vocabulary`` is the path of a byte-level BPE tokenizer file.
    """
    shared, this_run = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary)), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = held_for_run(this_run, lambda: ByteBpe(shared.value))
        for batch in batches:
            doc_ids = batch.column(0)
            for start, texts in text_slices(batch.column(1).to_pylist()):
                ids, lengths = bpe.encode(texts)
                data, ends = ids.astype("<u4").tobytes(), 4 * np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    doc_ids.slice(start, len(texts)),
                    pa.array([data[b - 4 * n:b] for b, n in zip(ends, lengths)], pa.binary()),
                    pa.array(bpe.decode(ids, lengths), pa.string()),
                ], names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")


def bpe_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document, to compare tokenizer builds."""
    encoded = encode_and_decode(spark.read.parquet(table_path(folder, "documents")))
    return encoded.selectExpr(
        "doc_id",
        "cast(length(ids) div 4 as bigint) as n_tokens",
        "sha2(ids, 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )

"""Alignment of two tokenizers over a corpus: which of their tokens cover the same text, and how often.

Both tokenizers cut a text at every single space between words, so each distinct
stretch between such spaces is encoded and aligned once for many texts. Its
tokens lie in flat arrays. Running sums of their lengths give the bytes at which
they end, and a join on these ends gives the places where both tokenizers cut.
Counts of token pairs are summed over slices of the corpus and then by Spark.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.bpe import byte_alphabet
from tillcast.llm.units import read_vocabulary, tokenizer_file
from tillcast.sources.sinks import cut_lineage
from tillcast.sources.tables import table_path

# Texts are aligned in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 4_000_000
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_PAIRS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))


def _lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    """``values`` as consecutive lists of ``counts`` elements."""
    return pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)), values)


def _joined(counts: np.ndarray, values: pa.Array, separator: str) -> pa.Array:
    """Strings of ``counts`` consecutive ``values`` each."""
    return pc.binary_join(_lists(counts, values), pa.scalar(separator, pa.large_string()).cast(values.type))


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of ``counts`` elements."""
    before = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(counts)
    return before[ends] - before[ends - counts]


class TokenizerPair:
    """A byte-level BPE (A) and a piece BPE with byte fallback (B), with the bytes of all their tokens."""

    def __init__(self, bytes_vocabulary: str, pieces_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
        self._a = Tokenizer.from_str(bytes_vocabulary)
        self._a.encode_special_tokens = True  # their strings in a text are ordinary text
        self._b = SentencePieceProcessor(model_proto=pieces_model)
        content, alphabet = json.loads(bytes_vocabulary), byte_alphabet()
        a_bytes = {i: bytes(alphabet[c] for c in token) for token, i in content["model"]["vocab"].items()}
        b_pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        b_bytes = [bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in b_pieces]
        self.tokens = [pa.array([a_bytes.get(i, b"") for i in range(max(a_bytes) + 1)], pa.large_binary()),
                       pa.array(b_bytes, pa.large_binary())]
        self.names = [pa.array(map(str, range(len(t))), pa.large_string()) for t in self.tokens]

    def encode(self, stretches: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A and B all ids in order and the number of ids of each string, each read with a space before it."""
        found = ([e.ids for e in self._a.encode_batch_fast([" " + s for s in stretches], add_special_tokens=False)],
                 self._b.encode(stretches, num_threads=1))
        return [(np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids))) for ids in found]


@lru_cache(maxsize=1)
def _pair_of_run(run: str, bytes_vocabulary: str, pieces_model: bytes) -> TokenizerPair:
    """Shared by the tasks that a worker does for one run."""
    return TokenizerPair(bytes_vocabulary, pieces_model)


def _stretches(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts cut at single spaces between visible characters, and the number of stretches of each text."""
    words = pc.split_pattern(texts, " ")
    counts = words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    encoded = words.flatten().dictionary_encode()
    known = encoded.dictionary.to_pylist()
    at = encoded.indices.to_numpy()
    open_start = np.array([not w or w[0].isspace() for w in known], bool)[at]
    open_end = np.array([not w or w[-1].isspace() for w in known], bool)[at]
    begins = np.ones(len(at), bool)
    begins[1:] = ~(open_start[1:] | open_end[:-1])
    begins[(np.cumsum(counts) - counts)] = True
    lengths = np.diff(np.append(np.flatnonzero(begins), len(at)))
    return _joined(lengths, words.flatten(), " "), _sums(begins, counts)


class _Alignment:
    """What the tokens of A and B in some distinct stretches have to do with each other."""

    def __init__(self, tokenizers: TokenizerPair, stretches: pa.Array):
        encoded = tokenizers.encode(stretches.to_pylist())
        whole = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), stretches, pa.scalar(" ", pa.large_string())).cast(pa.large_binary())
        self.same = np.ones(len(stretches), bool)
        for tokens, (ids, counts) in zip(tokenizers.tokens, encoded):
            self.same &= pc.equal(_joined(counts, tokens.take(pa.array(ids)), ""), whole).to_numpy(zero_copy_only=False)
        # Stretches that either tokenizer alters take no part; in all others the bytes run on alike for A and B.
        sizes = pc.binary_length(whole).to_numpy() * self.same
        sides = []
        for tokens, (ids, counts) in zip(tokenizers.tokens, encoded):
            ids = ids[np.repeat(self.same, counts)]
            sides.append((ids, np.cumsum(pc.binary_length(tokens).to_numpy()[ids], dtype=np.int64), counts * self.same))
        (a, a_ends, self.n_a), (b, b_ends, self.n_b) = sides

        # Every stretch of bytes between two neighbouring ends belongs to one token of A and one of B: a link.
        links = pa.table({"end": a_ends, "a": a}).join(
            pa.table({"end": b_ends, "b": b}), "end", join_type="full outer", use_threads=False).sort_by("end")
        ends = links["end"].to_numpy()
        shared = pc.and_(links["a"].is_valid(), links["b"].is_valid()).to_numpy()
        self.a, self.b = (pc.fill_null_backward(links[c]).to_numpy() for c in "ab")
        stretch_ends = np.cumsum(sizes)
        per_stretch = [np.bincount(np.searchsorted(stretch_ends, some), minlength=len(sizes)) for some in (ends, ends[shared])]
        self.n_links, self.n_groups = per_stretch

        groups = []
        for names, (ids, token_ends, _) in zip(tokenizers.names, sides):
            members = np.bincount(np.searchsorted(ends[shared], token_ends), minlength=int(shared.sum()))
            groups.append(_joined(members, names.take(pa.array(ids)), ","))
        self.groups = _joined(self.n_groups, pc.binary_join_element_wise(*groups, pa.scalar("|", pa.large_string())), ";")


def _rows(id_type: pa.DataType, count: int, **columns: pa.Array) -> pa.RecordBatch:
    """A batch with all columns of the aligned table; those not given are null."""
    kinds = {"slice": pa.int64(), "doc_id": id_type, **dict.fromkeys(_COUNTS, pa.int64()), "groups_sha256": pa.string(),
             "stretches": pa.binary(), "pairs": _PAIRS, "links": pa.binary(), "pair_of_link": pa.binary()}
    return pa.RecordBatch.from_pydict({name: columns.get(name, pa.nulls(count, kind)) for name, kind in kinds.items()})


def _aligned_slice(tokenizers: TokenizerPair, doc_ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """One row per text of a slice with its stretches, then one with the token pairs of the slice and where they occur."""
    texts = texts.cast(pa.large_string()).fill_null("")
    filled = pc.not_equal(texts, "")
    stretches, found = _stretches(texts.filter(filled))
    encoded = stretches.dictionary_encode()
    aligned = _Alignment(tokenizers, encoded.dictionary)
    at, counts = encoded.indices.to_numpy(), np.zeros(len(texts), np.int64)
    counts[filled.to_numpy(zero_copy_only=False)] = found
    altered = _sums(~aligned.same[at], counts) > 0
    at, counts = at[np.repeat(~altered, counts)], np.where(altered, 0, counts)

    number, ends = uuid.uuid4().int >> 65, np.cumsum(counts)
    groups = _joined(counts, aligned.groups.take(pa.array(at)), ";").to_pylist()
    yield _rows(
        doc_ids.type, len(texts), slice=pa.array(np.full(len(texts), number)), doc_id=doc_ids,
        **{name: pa.array(_sums(getattr(aligned, name)[at], counts)) for name in _COUNTS},
        groups_sha256=pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]),
        stretches=pa.array([at[e - n:e].astype(np.int32).tobytes() for e, n in zip(ends, counts)], pa.binary()))

    keys = pa.array(aligned.a.astype(np.int64) << 32 | aligned.b).dictionary_encode()
    often = np.repeat(np.bincount(at, minlength=len(aligned.same)), aligned.n_links)
    linked = pa.table({"pair": keys.indices, "n": often}).group_by("pair", use_threads=False).aggregate([("n", "sum")]).sort_by("pair")
    pairs = keys.dictionary.to_numpy()
    listed = pa.StructArray.from_arrays([pa.array((pairs >> 32).astype(np.int32)), pa.array(pairs.astype(np.int32)),
                                         linked["n_sum"].combine_chunks()], fields=list(_PAIRS.value_type))
    yield _rows(doc_ids.type, 1, slice=pa.array([number]), pairs=pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), listed),
                links=pa.array([aligned.n_links.astype(np.int32).tobytes()], pa.binary()),
                pair_of_link=pa.array([keys.indices.to_numpy().astype(np.int32).tobytes()], pa.binary()))


def _with_counts(aligned: pa.Table, counted: pa.Table) -> pa.Table:
    """Adds up the corpus-wide counts over the links of every text of one slice."""
    texts = aligned.filter(aligned["pairs"].is_null())
    pairs = aligned.filter(aligned["pairs"].is_valid())
    links, pair_of_link = (np.frombuffer(pairs[c][0].as_buffer(), np.int32) for c in ("links", "pair_of_link"))
    stretches = [np.frombuffer(s.as_buffer(), np.int32) for s in texts["stretches"]]
    at, counts = np.concatenate([np.zeros(0, np.int32), *stretches]), np.fromiter(map(len, stretches), np.int64, len(stretches))
    order = counted["pair"].to_numpy()
    sums = {}
    for name in ("n_best", "count_sum"):
        of_pair = np.zeros(len(order), np.int64)
        of_pair[order] = counted[name].to_numpy()
        sums[name] = _sums(_sums(of_pair[pair_of_link], links)[at], counts)
    return pa.table({**{name: texts[name] for name in ("doc_id", *_COUNTS)}, **sums, "groups_sha256": texts["groups_sha256"]})


def align_tokens(docs: DataFrame, bytes_vocabulary: str | None = None, pieces_model: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE (A) and a piece BPE (B) of every text correspond, one row per row of ``docs``.

    Both read a text with a space before it; the strings of special tokens are
    ordinary text. Where tokens of both end at the same byte, a group ends. A link is
    an occurrence of a token of A and one of B that share bytes, and the count of
    their ids is the number of such links in the corpus. Returned are ``doc_id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose
    count is the highest of their B id, ties included), ``count_sum`` (the counts of
    all links) and ``groups_sha256``, the digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that either tokenizer does not give back byte by
    byte, has no tokens: all its numbers are 0 and its digest is empty. Repeated rows
    count each on their own, and an empty table gives no rows. ``bytes_vocabulary``
    and ``pieces_model`` are paths of tokenizer files.
    """
    vocabulary, model = read_vocabulary(bytes_vocabulary), Path(tokenizer_file(pieces_model, "piece_bpe_32k.model")).read_bytes()
    shared = docs.sparkSession.sparkContext.broadcast((uuid.uuid4().hex, vocabulary, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column(1)).fill_null(0).to_numpy().astype(np.int64)
            piece = (np.cumsum(sizes) - sizes) // SLICE_BYTES
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(sizes)]):
                yield from _aligned_slice(_pair_of_run(*shared.value), *(c.slice(start, end - start) for c in batch.columns))

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{name} bigint" for name in _COUNTS)
    aligned = cut_lineage(docs.select("doc_id", "text").mapInArrow(
        run, f"slice bigint, doc_id {kind}, {counts}, groups_sha256 string, stretches binary, "
             "pairs array<struct<a: int, b: int, n: bigint>>, links binary, pair_of_link binary"), "aligned-texts")

    pairs = aligned.where("pairs is not null").select("slice", F.posexplode("pairs").alias("pair", "ids")).select("slice", "pair", "ids.*")
    totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("total"))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    judged = cut_lineage(totals.join(highest, "b").select(
        "a", "b", (F.col("total") == F.col("highest")).cast("bigint").alias("n_best"), F.col("total").alias("count_sum")), "token-pairs")
    counted = pairs.join(judged, ["a", "b"]).select(F.col("slice").alias("of_slice"), "pair", "n_best", "count_sum")
    return aligned.groupBy("slice").cogroup(counted.groupBy("of_slice")).applyInArrow(
        _with_counts, f"doc_id {kind}, {counts}, n_best bigint, count_sum bigint, groups_sha256 string")


def token_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of the two tokenizers over all documents."""
    return align_tokens(spark.read.parquet(table_path(folder, "documents")))

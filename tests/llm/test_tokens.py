"""BPE, token files and packing against the tokenizers library and brute force."""

from __future__ import annotations

import itertools
import os
import random
import weakref
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from llm_docs import doc_frame, words
from tillcast.llm import packing, token_files, toxicity
from tillcast.llm.bpe import ByteBpe, encode_and_decode
from tillcast.llm.storage import shared_uri
from tillcast.llm.units import UnitEncoder, held_for_run, library_encoder, read_vocabulary, strings, text_slices


def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def split(ids, lengths):
    ends = np.cumsum(lengths)
    return [ids[e - n:e].tolist() for e, n in zip(ends, lengths)]


def test_encoders_equal_the_library_on_random_texts():
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "a", "the", " The", "'s", "<|endoftext|>", "é", "日本", "\x1c", "\x85", "\t", "!!", "12", "😀", "՘", "aaaa"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    tokenizer = library()
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    bpe = ByteBpe(read_vocabulary())
    ids, lengths = bpe.encode(texts)
    assert split(ids, lengths) == want
    assert bpe.decode(ids, lengths) == [tokenizer.decode(i, skip_special_tokens=False) for i in want]
    assert split(*library_encoder(read_vocabulary()).encode(texts)) == want


def test_encode_and_decode_keeps_every_row(spark, odd_texts):
    rows = {r.doc_id: r for r in encode_and_decode(doc_frame(spark, odd_texts)).collect()}
    for i, text in enumerate(odd_texts):
        assert rows[i].decoded == (text or "")
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == library().encode(text or "", add_special_tokens=False).ids


def test_token_files_hold_all_ids_in_order(spark, odd_texts):
    docs = doc_frame(spark, odd_texts, ids=[30, 2, 11, 4, 50, 6, 70, 8, 90, 10, 1]).repartition(3)
    index = token_files.write_token_files(docs, shared_uri(spark, "test"), length=64)
    rows = sorted(token_files.read_document_ids(index).collect(), key=lambda r: r.doc_id)
    start = 0
    for row in rows:
        text = dict(zip([30, 2, 11, 4, 50, 6, 70, 8, 90, 10, 1], odd_texts))[row.doc_id] or ""
        want = np.array([*library().encode(text, add_special_tokens=False).ids, token_files.END_ID], "<u4")
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)
    assert len(rows) == len(odd_texts)


def test_sequences_are_padded_under_the_mask(spark):
    index = token_files.write_token_files(doc_frame(spark, ["a b c"]), shared_uri(spark, "test"), length=8)
    ids, mask = token_files.SequenceFile(index.first().file).sequence(0)
    assert ids.tolist() == [*library().encode("a b c").ids, token_files.END_ID, 0, 0, 0, 0]
    assert mask.tolist() == [True] * 4 + [False] * 4


def test_token_files_of_an_empty_table(spark):
    assert token_files.write_token_files(doc_frame(spark, []), shared_uri(spark, "test")).count() == 0


def test_boundaries_have_the_least_padding():
    rng = random.Random(2)
    for _ in range(30):
        longest = np.array(sorted(rng.sample(range(60), 7)))
        rows = np.array([rng.randint(1, 9) for _ in longest])

        def padded(ends):
            return sum(min(e for e in ends if e >= n) * r for n, r in zip(longest.tolist(), rows.tolist()))

        least = min(padded([*c, longest[-1]]) for c in itertools.combinations(longest[:-1].tolist(), 2))
        assert padded(packing.choose_boundaries(longest, rows, 3)) == least


def test_batches_keep_rows_and_budget(spark):
    sizes = [0, 0, 1, 5, 5, 6, 90, 400, 7, 7, 7] * 20
    lengths = spark.createDataFrame(list(enumerate(sizes)), "doc_id bigint, n_tokens bigint")
    packed = packing.pack_rows(lengths, buckets=4, batch_tokens=100).toPandas()
    assert sorted(packed.doc_id) == list(range(len(sizes)))
    assert (packed.padding >= 0).all()
    for _, batch in packed.groupby("batch"):
        assert batch.bucket_tokens.nunique() == 1
        assert len(batch) == 1 or batch.bucket_tokens.sum() <= 100
        assert sorted(batch.slot) == list(range(len(batch)))
    assert packing.pack_rows(lengths.limit(0)).count() == 0


def test_counts_equal_the_lengths_of_encoded_texts():
    texts = ["one two  two", "", "a<|endoftext|>b", "line\n one ", "two one"]  # made up for the test
    encoder = library_encoder(read_vocabulary())
    assert encoder.count(texts).tolist() == encoder.encode(texts)[1].tolist() == [
        len(e.ids) for e in library().encode_batch(texts, add_special_tokens=False)]


def test_new_words_go_to_the_library_together(monkeypatch):
    lone = library()
    sent = []

    class Recorded:
        """The library's tokenizer, noting how many texts it gets."""

        from_str = classmethod(lambda cls, vocabulary: cls())
        encode = staticmethod(lone.encode)

        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return lone.encode_batch_fast(texts, **options)

    monkeypatch.setattr("tokenizers.Tokenizer", Recorded)
    text = words(1, 4000).replace(" ", "\n", 1) + "\n" + "\n".join(f"{a}. {b}" for a, b in zip(*[iter(words(2, 2000).split())] * 2))
    ids, lengths = library_encoder(read_vocabulary()).encode([text])
    assert split(ids, lengths) == [lone.encode(text, add_special_tokens=False).ids]
    assert len(sent) < 200 and max(map(len, sent)) < 2000


def test_an_encoder_keeps_only_units_that_it_has_met_again():
    learnt = []

    def encode_strings(strings):
        learnt.extend(strings)
        return np.array([len(s) for s in strings if s]), np.array([s != "" for s in strings], np.int64)

    encoder = UnitEncoder(encode_strings, {"<end>": 7}, max_units=50)
    for i in range(40):
        ids, lengths = encoder.encode([f"a often<end>is seen only{i} " + " ".join(f"w{i}-{j}" for j in range(9)), "often"])
        assert ids.tolist()[:5] == [1, 6, 7, 2, 5] and ids[-1] == 5 and lengths.tolist() == [15, 1]
    assert len(encoder._index) < 80
    assert learnt.count(" often") == learnt.count(" seen") == 1


def test_a_worker_holds_the_object_of_one_run_only():
    first = held_for_run("first", lambda: ByteBpe(read_vocabulary()))
    assert held_for_run("first", lambda: None) is first
    gone = weakref.ref(first)
    del first
    assert held_for_run("second", lambda: "other") == "other"
    assert gone() is None


def test_counting_features_lets_go_of_an_earlier_encoder():
    gone = weakref.ref(held_for_run("packing", lambda: ByteBpe(read_vocabulary())))
    batch = pa.RecordBatch.from_pydict({"text": ["a word", None], "grade": [1, 0]})
    assert next(toxicity._feature_counts(iter([batch]))).num_rows == 2
    assert gone() is None


def test_texts_of_a_batch_become_strings_slice_by_slice():
    column = pa.array(["abc", None, "defg", "h"])
    texts = strings(column)
    slices = text_slices(texts, limit=5)
    assert next(slices) == (0, ["abc", "", "defg"])
    assert next(texts) == "h"

"""Token alignment against comparing all tokens of whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from llm_docs import doc_frame
from tillcast.llm import token_alignment
from tillcast.llm.bpe import byte_alphabet

FOLDER = os.environ["TOKENIZER_DIR"]


def token_spans(text: str, a: Tokenizer, b: SentencePieceProcessor):
    """(id, first byte, end) of the tokens of A and B, or None where one of them alters the text."""
    letters = byte_alphabet()
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
        return None
    spans = []
    for ids, parts in ((a_ids, a_bytes), (b_ids, b_bytes)):
        ends = [sum(map(len, parts[:i + 1])) for i in range(len(parts))]
        spans.append([(i, e - len(p), e) for i, p, e in zip(ids, parts, ends)])
    return spans


def expected(texts):
    a, b = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    spans = [token_spans(t or "", a, b) for t in texts]
    links = [[(i, j) for i, s, e in sp[0] for j, t, f in sp[1] if max(s, t) < min(e, f)] if sp else [] for sp in spans]
    counts = Counter(pair for some in links for pair in some)
    highest: Counter = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = []
    for sp, some in zip(spans, links):
        if not sp:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        ends = sorted({e for *_, e in sp[0]} & {e for *_, e in sp[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in sp) for start, end in zip([0, *ends], ends)]
        rows.append((len(sp[0]), len(sp[1]), len(groups), len(some), sum(counts[p] == highest[p[1]] for p in some),
                     sum(counts[p] for p in some), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return rows


def test_equals_comparing_all_tokens(spark, odd_texts, monkeypatch):
    # Made-up texts of parts that tokenizers treat in special ways.
    rng = random.Random(11)
    parts = [" ", " ", " ", "  ", "\n", "\t", "the", "The", "unbelievable", "naïve", "日本", "😀", "'s", "!!", "2024", "<|endoftext|>", "<s>",
             "<0x41>", " ", "\x85", "\x1c", " ", "　", "ing", "▁", "ｆｕｌｌ", "é", "​", "ß"]
    texts = [t for t in odd_texts if len(t or "") < 1000] + ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(400)]
    texts += ["the same words again"] * 30 + ["a" * 700]
    # Slices are small here, so that counts of several slices meet.
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 3000)
    rows = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(doc_frame(spark, texts).repartition(3)).collect()}
    assert len(rows) == len(texts)
    for i, want in enumerate(expected(texts)):
        assert rows[i] == want, texts[i]


def test_null_ids_and_empty_tables(spark):
    assert token_alignment.align_tokens(doc_frame(spark, [])).count() == 0
    rows = token_alignment.align_tokens(doc_frame(spark, ["a b", "a b", None], ids=[None, None, None])).collect()
    assert sorted((r.doc_id, r.n_a, r.count_sum) for r in rows) == [(None, 0, 0), (None, 2, 4), (None, 2, 4)]

"""Alignment of two tokenizers against a byte-by-byte search, on texts made up here."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
from pyspark.sql import functions as F

from pipewright.llm import jobs, token_alignment

TEXTS = [None, "", " ", "a", "don't  stop\n\n now ", "é ü ß 漢字 \x85 end", "▁ a piece mark", "<s> </s> <|endoftext|>", "x" * 3000, "\r\n\ttabs",
         "the the the", "tokenization of uncommonplace words", "café", "ﬁne", "😀 <0x0A>", "a\x00b"]


def brute_force(texts):
    """Digest columns of each text by comparing the byte ranges of every two tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{jobs.ALIGNED[0]}")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/{jobs.ALIGNED[1]}")
    letters = token_alignment.byte_letters()
    links, out = [], []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]).astype(int).tolist(), np.cumsum([len(x) for x in b_bytes]).astype(int).tolist()
        links.append([(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                      if max(a_ends[i] - len(a_bytes[i]), b_ends[j] - len(b_bytes[j])) < min(a_ends[i], b_ends[j])])
        both = sorted(set(a_ends) & set(b_ends))
        groups = [",".join(str(i) for i, e in zip(a, a_ends) if low < e <= high) + "|" + ",".join(str(i) for i, e in zip(b, b_ends) if low < e <= high)
                  for low, high in zip([0, *both], both)]
        out.append([len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""])
    count = collections.Counter(pair for own in links for pair in set(own))
    most = collections.defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    return [tuple(row) + (len(own), sum(count[p] == most[p[0]] for p in own), sum(count[p] for p in own)) for row, own in zip(out, links)]


def test_alignment_matches_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 400)
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 100)
    rng = random.Random(1)
    texts = [*TEXTS, *("".join(rng.choices([" ", "\n", "'s", "ing", "7", "é", "漢", "!?", "Th", "un", "common", "  ", "ation"], k=25)) for _ in range(150))]
    texts += texts[20:30]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.aligned_tokens(spark, str(tmp_path)).orderBy("doc_id").select(
        "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum").collect()
    assert [tuple(r) for r in got] == brute_force(texts)


def test_alignment_keeps_other_columns_and_takes_empty_tables(spark):
    models = [token_alignment.read_file(spark, f"file://{os.environ['TOKENIZER_DIR']}/{name}") for name in jobs.ALIGNED]
    frame = spark.createDataFrame([(None, "two words", "mine", 5), (1, None, None, 6)], "doc_id long, text string, links string, n_a long")
    aligned = token_alignment.align_tokens(frame, *models)
    assert aligned.columns == ["doc_id", "links", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    found = {r["links"]: r for r in aligned.collect()}
    assert found["mine"]["n_links"] == 2 and found["mine"]["groups"].count("|") == 2 and found[None]["groups"] == ""
    assert token_alignment.align_tokens(frame.where(F.lit(False)), *models).count() == 0


def test_groups_of_long_chains():
    """A chain in which each token overlaps the next one is one group."""
    a, b = np.arange(2, 2001, 2), np.append(np.arange(1, 2000, 2), 2000)
    assert set(token_alignment.last_tokens(a, b).tolist()) == {len(b) - 1}

"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows built here.

All texts, addresses, numbers and chat turns are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

import corpus_pipeline
from pipewright.llm import (byte_bpe, chat, compression_quality, context_mixing, mixing, near_duplicates, personal_data,
                            quality_rules, token_counts, top_k)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", "  \n ", "one", "ONE", "a b c d", "x" * 30_000, "tab\tand\nline\n\n", "é ü ß 漢字 \x85 end", "A b C d E f"]


def sentence(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def documents(spark, texts):
    """Rows with an extra column whose name the operators use themselves."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string")


def shingles(text):
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(text or "")]
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    texts = list(ODD)
    for _ in range(12):
        base = sentence(rng, rng.randint(30, 120)).split()
        texts.append(" ".join(base))
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i]["component_id"] for i in range(len(texts))] == root
    assert all(r["kept"] == (i == root[i]) for i, r in got.items())


def test_near_duplicates_of_repeated_null_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, None)], "doc_id long, text string")
    got = sorted(near_duplicates.near_duplicates(rows).collect(), key=repr)
    assert len(got) == 4 and all(r["kept"] for r in got)
    assert near_duplicates.near_duplicates(rows.limit(0)).count() == 0


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.read_ranks(spark, f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")


def test_byte_bpe_equals_public_encoder(spark, ranks):
    import tiktoken

    public = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    texts = [*ODD, "a" * 5000, "don't  stop\n\n now ", *("".join(rng.choices([" ", "\n", "'s", "ing", "7", "é", "漢", "!?", "Th", "\x1c"], k=40)) for _ in range(300))]
    encoded = byte_bpe.encode(documents(spark, texts), ranks)
    got = {r["doc_id"]: r for r in byte_bpe.decode(encoded, ranks).collect()}
    for i, text in enumerate(texts):
        assert got[i]["token_ids"] == public.encode_ordinary(text or "")
        assert bytes(got[i]["decoded"]) == (text or "").encode()
        assert got[i]["id"] == "extra"


def test_personal_data_matches_patterns_and_adds_secrets(spark):
    texts = [*ODD, "write a.b@c.example.com_x@y.org now", "1.2.3.4.5.6.7.8 and 999.1.1.1", "+1 (234) 555-0100+49 30 1234567", "4111 1111 1111 1111",
             *(f"some words, token = \"{hashlib.sha1(bytes([k])).hexdigest()}\" then more" for k in range(20)), *("plain-words-joined-by-hyphens-2 are fine" for _ in range(20))]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in value.split(".")), "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    docs = documents(spark, texts)
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    got = {r["doc_id"]: r["spans"] for r in found.collect()}
    for i, text in enumerate(texts):
        want = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
        assert [tuple(s) for s in got[i] if s["kind"] != "secret"] == want
        assert sum(s["kind"] == "secret" for s in got[i]) == ("token" in (text or ""))
    hidden = {r["doc_id"]: r["text"] for r in personal_data.redact(found).collect()}
    assert hidden[len(ODD)] == "write [EMAIL][EMAIL] now" and hidden[0] is None and hidden[1] == ""


def test_short_and_grouped_identifiers_are_hidden(spark):
    # All numbers and passwords are made up for the test.
    private = ["ssn: 123-45-6789", "passport X1234567", "password: hunter2", "Password = \"swordfish\"", "pwd: p@ss!w0rd",
               "IBAN DE89 3704 0044 0532 0130 00", "iban: GB29 NWBK 6016 1331 9268 19", "account: 12345678"]
    harmless = ["the passport office opens at 9", "version 12345 of page 12", "a key part of 2019", "Password rules: none", "chapter X1234567"]
    usual = [*(f"some words, token = \"{hashlib.sha1(bytes([k])).hexdigest()}\" then more" for k in range(20)), *("plain-words-joined-by-hyphens-2 are fine" for _ in range(20))]
    docs = documents(spark, [*(f"so {t} and then on" for t in private + harmless), *usual])
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    hidden = [r["text"] for r in personal_data.redact(found).orderBy("doc_id").collect()]
    words = ["ssn: ", "passport ", "password: ", "Password = \"", "pwd: ", "IBAN ", "iban: ", "account: "]
    assert hidden[:len(private)] == [f"so {w}[SECRET]{'\"' if '\"' in w else ''} and then on" for w in words]
    assert hidden[len(private):len(private) + len(harmless)] == [f"so {t} and then on" for t in harmless]


def test_personal_data_in_long_runs_and_of_many_matches(spark):
    # All addresses are made up for the test.
    addresses = " ".join(f"10.{i % 256}.{i // 256 % 256}.7" for i in range(30_000))
    docs = spark.createDataFrame([(0, "!" * 1_000_000), (1, addresses), (2, "#" * 300_000), (3, "a#" * 100_000)], "doc_id long, text string")
    start = time.monotonic()
    got = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs, personal_data.train(docs)).collect()}
    assert time.monotonic() - start < 60
    assert got[0] == got[2] == got[3] == []
    assert [(s["start"], s["end"]) for s in got[1]] == [m.span() for m in re.finditer(r"\S+", addresses)]


def test_chat_reads_back(spark):
    rows = [(1, 0, "user", "<|end|> <\\|x"), (1, 1, "assistant", "<|start|>ok<"), (2, 0, "assistant", None), (2, 1, None, "| <\\\\|text|>"),
            (3, None, "system", ""), (3, 1, "user", "u"), (3, 2, "assistant", "one"), (3, 3, "user", "v"), (3, 4, "assistant", "two")]
    talk = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(talk).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert [got[c]["valid"] for c in (1, 2, 3)] == [True, False, True]


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(900, 6)) * 4)
    vectors[100:400] = vectors[7]  # many equal rows, so that ties decide
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = collections.defaultdict(list)
    for r in top_k.top_k(frame.where("vec_id % 20 = 0"), frame, k=15).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    assert len(got) == 45
    for q, found in got.items():
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-scores[i], i))[:15]
        assert found == [(i, int(scores[i])) for i in best]
    odd = spark.createDataFrame([([0.5, float("nan")],), ([0.5, None],), (None,), ([0.51, -0.01],)], "v array<float>")
    assert [r[0] for r in odd.select(top_k.whole_numbers(F.col("v"))).collect()] == [None, None, None, [32.0, -1.0]]


def test_top_k_of_negative_ties_and_an_empty_table(spark):
    same = [[-5.0, 3.0]] * 600
    rows = [(i + 1000 if i < 300 else i - 300, v) for i, v in enumerate(same)]
    candidates = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    queries = spark.createDataFrame([(5000, [10.0, 1.0])], candidates.schema)
    got = top_k.top_k(queries, candidates, k=5).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(i, -47) for i in range(5)]
    assert top_k.top_k(queries, candidates.limit(0)).count() == 0 and top_k.top_k(queries.limit(0), candidates).count() == 0


@pytest.mark.parametrize("groups", [0, 20])
def test_trees_cover_their_rows(groups):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(6000, 16))
    points /= np.linalg.norm(points, axis=1)[:, None]
    if groups:
        points = points[rng.integers(0, groups, 6000)] + rng.normal(size=points.shape) * 0.01
    points[0] = 0  # the vector of an empty text comes first
    queries, ids = points[::40] * 64 // 1, np.arange(6000)
    points = points * 64 // 1
    run = top_k.Search(queries, ids[::40], points, ids, 10)
    tree = top_k.cover_tree(points)
    run.walk(top_k.cover_tree(queries), tree)
    scores = queries @ points.T
    scores[np.arange(150), ids[::40]] = -np.inf
    assert (run.found == np.argsort(-scores, axis=1, kind="stable")[:, :10]).all()
    open_nodes = [tree]
    while open_nodes:
        node = open_nodes.pop()
        assert np.sqrt(((points[node.rows] - node.centre) ** 2).sum(axis=1)).max() <= node.radius + 1e-9
        assert not node.children or sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
        assert all(c.radius <= node.radius / 2 for c in node.children)
        open_nodes += node.children


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    docs = documents(spark, [*ODD, *(sentence(rng, rng.randint(1, 60)) for _ in range(600))])
    plan = mixing.plan_mix(docs).collect()
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    taken, target, total = collections.Counter(), {}, 0
    for r in plan:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
        total += r["size"]
    assert len(plan) == len(source) and sum(target.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - t) <= 60 for s, t in target.items())
    assert sorted(map(repr, plan)) == sorted(map(repr, mixing.plan_mix(docs).collect()))
    assert mixing.plan_mix(docs.limit(0)).count() == 0
    assert mixing.source_targets({"a": 100, "b": 100, None: 100}) == {"a": 200, "b": pytest.approx(500 / 3), None: pytest.approx(250 / 3)}
    quotas = np.array([40, 7, 0])
    assert mixing.split_quotas(quotas, 5, 0).sum(axis=0).tolist() == quotas.tolist()


def test_mixed_rows_are_shuffled_within_their_shard(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 200)
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 20)
    rng = random.Random(9)
    docs = documents(spark, [sentence(rng, 30) for _ in range(600)]).withColumns({"lang": F.lit("en"), "n_chars": F.length("text").cast("long")})
    shards = {(r["doc_id"], s) for r in mixing.plan_mix(docs).collect() for s in r["shards"]}
    mixed = corpus_pipeline.mix_sources(spark, docs, "").withColumn("part", F.spark_partition_id()).collect()
    ids = [r["doc_id"] for r in mixed]
    assert len(ids) > len(set(ids)) and sum(a == b for a, b in zip(ids, ids[1:])) < 10
    assert sum(a < b for a, b in zip(ids, ids[1:])) == pytest.approx(len(ids) / 2, rel=0.15)
    parts = collections.defaultdict(set)
    for r in mixed:
        parts[r["doc_id"]].add(r["part"])
    together = collections.defaultdict(set)  # a shard's documents all have a copy in one partition
    for doc, shard in shards:
        together[shard].add(doc)
    assert len(together) > 1 and all(set.intersection(*(parts[d] for d in own)) for own in together.values())


@pytest.mark.parametrize("block_bytes", [2, 6, 1 << 20])
def test_token_counts_across_blocks(spark, tmp_path, block_bytes):
    files = {"a": [3, 4, 9, 9, 5, 9, 1, 2], "b": [9], "c": [], "d": [1] * 50 + [9]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    got = sorted((r["file"][-1], r["document"], r["n_tokens"], r["ended"]) for r in token_counts.count_tokens(spark, str(tmp_path), 9, block_bytes=block_bytes).collect())
    assert got == [("a", 0, 2, True), ("a", 1, 0, True), ("a", 2, 1, True), ("a", 3, 2, False), ("b", 0, 0, True), ("d", 0, 50, True)]


def test_context_mixing_counts_and_learns(spark):
    rng = random.Random(5)
    common = [sentence(rng, 1) for _ in range(60)]
    texts = [*ODD, *(" ".join(rng.choices(common, k=80)) for _ in range(120)), " ".join(sentence(rng, 80, "qxzjkv").split())]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r for r in context_mixing.score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    tokens = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [None] for t in texts]
    count = collections.Counter(t for i, own in enumerate(tokens) if i % 5 for t in own)
    n, v = sum(count.values()), len(count)
    for i, own in enumerate(tokens):
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(t in count for t in own), n)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((count[t] + 1) / (n + v + 1)) for t in own))
        assert got[i]["score"] < 0
    held_out = [got[i] for i in range(len(ODD), len(texts) - 1) if i % 5 == 0]
    assert max(r["bits_per_byte"] for r in held_out) < got[len(texts) - 1]["bits_per_byte"]


def test_context_mixing_reads_words_in_order(spark):
    rng = random.Random(8)
    common = [sentence(rng, 1) for _ in range(200)]
    after = {w: rng.choices(common, k=3) for w in common}

    def fluent():
        out = [rng.choice(common)]
        while len(out) < 100:
            out.append(rng.choice(after[out[-1]]))
        return out

    held_out = [fluent() for _ in range(20)]
    texts = [*(" ".join(fluent()) for _ in range(200)), *map(" ".join, held_out), *(" ".join(rng.sample(w, len(w))) for w in held_out)]
    got = {r["doc_id"]: r["score"] for r in context_mixing.score_texts(documents(spark, texts), F.col("doc_id") < 200).collect()}
    assert all(got[200 + i] > got[220 + i] + 50 for i in range(20))


def test_pairs_of_words_are_merged_in_little_memory():
    rng = np.random.default_rng(6)
    context = rng.integers(0, 1 << 40, 200_000, np.uint64) << np.uint64(17)
    every = np.concatenate([context | rng.integers(0, 64, len(context), np.uint64), context | np.uint64(1 << 16) | rng.integers(0, 1 << 16, len(context), np.uint64)])
    keys = [np.sort(rng.choice(every, 100_000, replace=False)) for _ in range(8)]
    n = [rng.integers(0, 3, len(k), np.uint32) for k in keys]
    found, which = np.unique(np.concatenate(keys), return_inverse=True)
    tracemalloc.start()
    got, total = context_mixing.merged(keys, n)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(got, found) and np.array_equal(total, np.bincount(which, np.concatenate(n)))
    assert peak < 30 * sum(map(len, keys))
    assert all(np.array_equal(context_mixing.unpack(context_mixing.pack(x)), x) for x in (found, total.astype(np.uint64), found[:0]))


def test_code_probabilities_add_up_to_one():
    """Over all bytes that a context's codes can go on with, seen or not, the probabilities add up to 1."""
    rng = np.random.default_rng(3)
    usual = rng.integers(0, 50, 1 << 16)
    first = (np.array([[5], [9]], np.uint64) << np.uint64(17)) | np.arange(64, dtype=np.uint64)
    second = (np.array([[9 << 7 | 1 << 6 | 33], [12 << 7 | 1 << 6 | 3]], np.uint64) << np.uint64(10)) | np.arange(1024, dtype=np.uint64)
    keys = np.sort(np.concatenate([first.ravel(), second.ravel()]))
    n = np.where(rng.random(len(keys)) < 0.05, rng.integers(1, 40, len(keys)), 0)
    n[:64] = 0
    prices = context_mixing.code_prices(keys, n, np.append(0, np.cumsum(usual)))
    context = np.unique(keys >> np.uint64(16), return_inverse=True)[1]
    assert np.bincount(context, np.exp(prices)) == pytest.approx(np.ones(4), rel=1e-3)
    assert prices[n > 20].min() > prices[(n == 0) & (context == 2)].mean()


def test_packed_numbers_read_back():
    numbers = np.array([0, 1, 255, 256, 2**63 + 5, 2**64 - 1], np.uint64)
    assert (context_mixing.unpack(context_mixing.pack(numbers)) == numbers).all()
    assert not len(context_mixing.unpack(context_mixing.pack(numbers[:0])))


def test_prices_add_up_to_one():
    """Over all bytes that can follow a context, the probabilities add up to 1."""
    text = np.frombuffer(b"the then that ", np.uint8)
    mixer = context_mixing.Mixer(context_mixing.count_bits(text, np.array([0, 4, 9]), np.array([5, 2, 1])))
    nexts = np.stack([np.full(256, ord("t"), np.uint8), np.arange(256, dtype=np.uint8)], axis=1).ravel()
    first = float(np.exp(mixer.price(np.array([ord("t")], np.uint8), np.zeros(1, np.int64)))[0])
    assert np.exp(mixer.price(nexts, np.arange(0, 512, 2))).sum() == pytest.approx(first, rel=1e-4)


def labelled(spark):
    rng = random.Random(6)
    texts = [*ODD, *(sentence(rng, 90) if i % 2 else " ".join(w + "$$$" for w in sentence(rng, 90, "abxyz").split()) for i in range(400))]
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(ODD), len(texts)) if i % 4 < 2] + [(10**6, 1), (None, 0), (3, None)], "doc_id long, quality int")
    return documents(spark, texts), labels, range(len(ODD), len(texts))


@pytest.mark.parametrize("operator", ["compression", "rules"])
def test_quality_on_held_out_rows(spark, operator):
    docs, labels, usual = labelled(spark)
    module, apply = {"compression": (compression_quality, compression_quality.score), "rules": (quality_rules, quality_rules.apply_rules)}[operator]
    got = {r["doc_id"]: r["score"] for r in apply(docs, module.train(docs, labels)).collect()}
    assert len(got) == docs.count() and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == (i % 2 == 1) for i in usual if i % 4 >= 2]) > 0.95
    none = module.train(docs, labels.limit(0))  # without labels every score is the same
    assert {r["score"] for r in apply(docs, none).collect()} == {0.5}


def test_rule_counts_match_brute_force(spark):
    rng = random.Random(7)
    texts = [*ODD, *("".join(rng.choices(["a ", "b ", "a b c ", "#*", "\n", "a b\n", "é", "<x>\r\n", "\t"], k=60)) for _ in range(200))]
    docs = documents(spark, texts)
    model = quality_rules.NgramModel(np.zeros(quality_rules.FEATURES, np.float32), 0.0, 0.0)
    got = {r["doc_id"]: r for r in quality_rules.apply_rules(docs, model).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        w = WORD.findall(text)
        triples = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {j + k for j in range(len(w) - 2) if triples[tuple(w[j:j + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[i])[1:6] == want
        assert got[i]["base_failed"] == (len(w) < 50 or 2 * len(covered) > len(w))


def test_personal_data_job_counts_each_kind(spark, tmp_path):
    from pipewright.llm.jobs import personal_data_spans

    spark.createDataFrame([(1, "x@y.org, 1.2.3.4 and z@y.org"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in personal_data_spans(spark, str(tmp_path)).collect()}
    spans = "email:0:7,email:21:28,ip:9:16"
    assert tuple(got[1]) == (1, 2, 1, 0, 0, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert tuple(got[2]) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_long_pieces_merge_as_in_a_matrix(ranks):
    coder = byte_bpe.ByteBpe(ranks)
    piece = ("thering" * 100).encode()
    assert coder.merge_long(piece).tolist() == coder.merge_matrix([piece])[0].tolist()


def test_columns_of_text_may_be_sliced():
    column = pa.array(["skip", "two words", None, "x"]).slice(1)
    assert [len(s) for s in near_duplicates.shingle_sets(column)] == [1, 0, 1]


def test_pieces_of_many_texts_are_those_of_the_pattern():
    rng, find = random.Random(5), regex.compile(byte_bpe.PATTERN).findall
    letters = ["'", "s", "t", "re", "v", "ve", "ll", "S", " ", " ", "\n", "\xa0", "\x1c", "7", "²", "é", "漢", "́", "!", "\0"]
    for _ in range(500):
        texts = ["".join(rng.choices(letters, k=rng.randint(0, 12))) for _ in range(4)] + ["'s"]
        raw = [t.encode() for t in texts]
        starts = byte_bpe.piece_starts(b"".join(raw), np.cumsum([len(r) for r in raw])).tolist()
        assert [b"".join(raw)[a:b].decode() for a, b in zip(starts, [*starts[1:], None])] == [p for t in texts for p in find(t)]


def test_pieces_of_one_hash_stay_apart(monkeypatch):
    monkeypatch.setattr(byte_bpe, "BYTE_WEIGHTS", np.zeros(256, np.uint64))
    data = np.frombuffer(b"abcabdababc", np.uint8)
    starts, sizes = np.array([0, 3, 6, 8]), np.array([3, 3, 2, 3])
    group, first = byte_bpe.alike(data, starts, sizes)
    assert group[0] == group[3] and len(set(group.tolist())) == 3
    assert [data[a:a + n].tobytes() for a, n in zip(starts[first[group]], sizes[first[group]])] == [b"abc", b"abd", b"ab", b"abc"]


def test_large_batches_keep_their_rows(spark, ranks):
    docs = spark.range(12).selectExpr("id", "repeat(concat(id, ' words '), 100000) AS text").coalesce(1)
    kept = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    assert kept.where(F.col("decoded") == F.col("text").cast("binary")).select("id").distinct().count() == 12

"""Shared lines against a brute-force count, on texts made up here."""

from __future__ import annotations

import collections
import random
import re

import pytest

from pipewright.llm import line_dedup

WHITE = " \t\n\v\f\r"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(WHITE))


def expected(rows, min_chars, min_documents):
    holders = collections.defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        own = [line for line in lines if i is None or len(own := holders.get(key(line), ())) < min_documents or i == max(own)]
        out.append((i, None if text is None else "\n".join(own), len(lines), len(lines) - len(own)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("bits", [1 << 12, 1 << 20])  # the small filter is nearly full
def test_shared_lines_match_brute_force(spark, bits):
    rng = random.Random(1)
    pool = ["".join(rng.choices("abcdE é漢", k=rng.randint(8, 30))) for _ in range(120)]
    pool += [" \t" + p.upper() + "\r" for p in pool[:40]] + ["", "  ", "\x85edge of a line\x85"]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(0, 12)))) for i in range(400)]
    rows += [(500, None), (501, ""), (None, "\n".join(pool[:30])), (502, "\n\n"), (7, rows[7][1]), (7, rows[8][1]), (503, "x" * 100_000)]
    frame = spark.createDataFrame([(i, t, "kept", "own") for i, t in rows], "doc_id long, text string, suspects string, n_dropped string").repartition(5)
    got = line_dedup.drop_shared_lines(frame, min_chars=12, min_documents=5, filter_bits=bits)
    assert got.columns == ["doc_id", "text", "suspects", "n_lines", "n_dropped"]
    found = got.collect()
    assert {r["suspects"] for r in found} == {"kept"}
    assert sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in found), key=repr) == expected(rows, 12, 5)
    assert sum(r["n_dropped"] for r in found) > 100


def test_frequent_line_and_empty_table(spark):
    rows = [(i, f"a line that every document shares\nown words of document number {i}") for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = line_dedup.drop_shared_lines(frame, min_chars=20).orderBy("doc_id").collect()
    assert [r["n_dropped"] for r in found] == [1] * 59 + [0] and found[59]["text"] == rows[59][1]
    assert line_dedup.drop_shared_lines(frame.limit(0)).count() == 0


def test_filter_holds_every_repeated_line(spark):
    texts = [(f"line {i % 300} with some more words to it\nunique {i} and some more words to it",) for i in range(600)]
    packed = line_dedup.seen_twice(spark.createDataFrame(texts, "text string").repartition(6), min_chars=10, bits=1 << 16)
    import pyarrow as pa

    column = pa.array([t for t, in texts[:300]])
    held = set()
    for lines in line_dedup.long_lines(column, 10):
        at = line_dedup.places(lines.hashes, 1 << 16)
        there = (packed[at >> 3] >> (7 - (at & 7)) & 1).all(axis=0)
        held |= {bytes(lines.data[a:b]) for a, b, h in zip(lines.starts, lines.ends, there) if h}
    assert {h for h in held if h.startswith(b"line")} == {f"line {i} with some more words to it".encode() for i in range(300)}
    assert sum(h.startswith(b"unique") for h in held) < 15

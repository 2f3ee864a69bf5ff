"""Align the tokens of two tokenizers over the same text.

Tokens of both cover the text's bytes. Each token points to the token farthest to
the right that overlaps it; following these pointers ends at the last token of a
group, where both tokenizers have a boundary. Doubling the pointers for all tokens
at once gets there in a number of rounds that is the logarithm of the longest group.

Statistics of linked pairs (in how many documents two tokens overlap) are counted
per block of documents first. Each block then gets the counts of its own distinct
pairs, so that no pair, however common, is sent once for each document.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pipewright.llm.byte_bpe import parts, spans
from pipewright.session import scratch_path

#: Text of about this size is aligned at once, and its pairs are counted together.
BLOCK_BYTES = 16 << 20
CHUNK_BYTES = 1 << 18
TWO_SPACES = re.compile(r"\s\s").search
CUT = re.compile(r"(?<=\S)(?= \S)").split
#: Stretches of text whose tokens a task keeps; beyond this it starts afresh.
KEPT_STRETCHES = 300_000


def read_file(spark: SparkSession, path: str) -> bytes:
    """A tokenizer's file, through Spark's reader."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


class Vocabulary:
    """The bytes of each token id."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        return self.data[spans(self.starts[ids], self.sizes[ids])]


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteLevel:
    """A byte-level BPE tokenizer from its JSON file."""

    def __init__(self, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model.decode())
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        letters = byte_letters()
        self.vocabulary = Vocabulary([bytes(letters[c] for c in self.tokenizer.id_to_token(i)) for i in range(self.tokenizer.get_vocab_size())])

    def __call__(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts that begin with a space."""
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class Pieces:
    """A SentencePiece tokenizer from its model file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.tokenizer = SentencePieceProcessor(model_proto=model)
        pieces = [self.tokenizer.id_to_piece(i) for i in range(self.tokenizer.get_piece_size())]
        self.vocabulary = Vocabulary([bytes([int(p[3:5], 16)]) if self.tokenizer.is_byte(i) else p.replace("▁", " ").encode()
                                      for i, p in enumerate(pieces)])
        #: Whether no piece goes on after a space, so that words can be encoded one by one.
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)

    def __call__(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts that begin with a space, which the tokenizer puts there itself."""
        return self.tokenizer.encode([t[1:] for t in texts], num_threads=1)


@dataclass
class Aligned:
    """Token ids of stretches of text one after the other, how many each stretch has, and how many tokens each group has."""

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    n_groups: np.ndarray


def last_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For each A token, then each B token, the last B token of its group.

    Ends are rising byte offsets; both end at the same one.
    """
    n = len(a_ends)
    to_b = np.searchsorted(b_ends, a_ends)  # the token over an A token's last byte ends there or later
    to_a = np.searchsorted(a_ends, b_ends)
    own = np.arange(len(b_ends)) + n
    step = np.concatenate([to_b + n, np.where(a_ends[to_a] > b_ends, to_a, own) if n else own])
    while True:
        further = step[step]
        if np.array_equal(further, step):
            return step - n
        step = further


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def written_groups(found: Aligned) -> list[str]:
    """The groups of each stretch in writing: ``a1,a2|b1;a3|b2,b3`` for two groups, of decimal ids."""
    names = Vocabulary([b"%d," % i for i in range(int(max(found.a.max(initial=-1), found.b.max(initial=-1))) + 1)])
    a_ends, b_ends = np.cumsum(found.a_sizes), np.cumsum(found.b_sizes)
    group_ends = a_ends + b_ends
    ids = np.zeros(len(found.a) + len(found.b), np.int64)
    ids[np.arange(len(found.a)) + np.repeat(b_ends - found.b_sizes, found.a_sizes)] = found.a
    ids[np.arange(len(found.b)) + np.repeat(a_ends, found.b_sizes)] = found.b
    data, ends = names.decode(ids), np.cumsum(names.sizes[ids])
    data[ends[group_ends - found.b_sizes - 1] - 1] = ord("|")
    data[ends[group_ends - 1] - 1] = ord(";")
    bounds = np.concatenate(([0], ends))[np.concatenate(([0], group_ends))[_starts(found.n_groups)]]
    # The last sign of each stretch is left out.
    return [data[x:max(x, y - 1)].tobytes().decode() for x, y in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


class Aligner:
    """Aligns whole texts from their stretches, which are aligned once and kept."""

    def __init__(self, a_model: bytes, b_model: bytes):
        self.coders = ByteLevel(a_model), Pieces(b_model)
        #: The place of each linked pair of ids; pairs keep it as long as the object lives.
        self.pairs: dict[int, int] = {}
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.written: list[str] = []
        self.figures = np.zeros((4, 0), np.int64)  # tokens of both kinds, groups, and whether the bytes are another text's
        self.links, self.link_ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def stretches(self, text: str) -> list[str]:
        """A space and the text, cut before each lone space between two other characters; no token crosses a cut."""
        if not text:
            return []
        if not self.coders[1].by_word:
            return [" " + text]
        if text[0].isspace() or text[-1].isspace() or TWO_SPACES(text):
            return CUT(" " + text)
        return [" " + word for word in text.split(" ")]

    def learn(self, new: list[str]) -> None:
        """Align new stretches, all at once."""
        raw = [t.encode() for t in new]
        same = np.ones(len(new), bool)
        found = []
        for coder in self.coders:
            ids = coder(new)
            n = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter(chain.from_iterable(ids), np.int64, int(n.sum()))
            data, bounds = coder.vocabulary.decode(flat), _starts(coder.vocabulary.sizes[flat])[_starts(n)].tolist()
            same &= np.array([data[x:y].tobytes() == r for x, y, r in zip(bounds, bounds[1:], raw)])
            found.append((flat, n))
        (a, n_a), (b, n_b) = ((flat[np.repeat(same, n)], n * same) for flat, n in found)
        a_ends, b_ends = (np.cumsum(coder.vocabulary.sizes[ids]) for coder, ids in zip(self.coders, (a, b)))
        last = last_tokens(a_ends, b_ends)
        closing = np.flatnonzero(last[len(a):] == np.arange(len(b)))
        group = np.searchsorted(closing, last)
        a_sizes, b_sizes = (np.bincount(g, minlength=len(closing)) for g in (group[: len(a)], group[len(a):]))
        n_groups = np.bincount(np.repeat(np.arange(len(new)), n_b)[closing], minlength=len(new))
        self.written += written_groups(Aligned(a, b, n_a, n_b, a_sizes, b_sizes, n_groups))
        # One link for each stretch of bytes between two neighbouring boundaries.
        cuts = np.union1d(a_ends, b_ends)
        at = np.searchsorted(a_ends, cuts)
        pairs, inverse = np.unique(a[at] << 32 | b[np.searchsorted(b_ends, cuts)], return_inverse=True)
        places = np.array([self.pairs.setdefault(p, len(self.pairs)) for p in pairs.tolist()], np.int32)
        n_links = np.bincount(np.repeat(np.arange(len(new)), n_a)[at], minlength=len(new))
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        self.figures = np.concatenate([self.figures, [n_a, n_b, n_groups, ~same]], axis=1)
        self.links = np.concatenate([self.links, places[inverse]])
        self.link_ends = np.concatenate([self.link_ends, self.link_ends[-1] + np.cumsum(n_links)])

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """For each text its numbers of tokens and groups, the written groups, and the number of its links; and all links in a row.

        A text that either tokenizer doesn't keep byte for byte has no tokens.
        """
        if len(self.index) > KEPT_STRETCHES:
            self._forget()
        split = [self.stretches(t or "") for t in texts]
        flat = list(chain.from_iterable(split))
        if new := sorted(set(flat).difference(self.index)):
            self.learn(new)
        at = np.fromiter(map(self.index.__getitem__, flat), np.int64, len(flat))
        n = np.fromiter(map(len, split), np.int64, len(split))
        figures = np.diff(np.concatenate([np.zeros((4, 1), np.int64), np.cumsum(self.figures[:, at], axis=1)], axis=1)[:, _starts(n)], axis=1)
        keep = figures[3] == 0
        at = at[np.repeat(keep, n)]
        names, bounds = [self.written[k] for k in at.tolist()], _starts(n * keep)
        groups = [";".join(names[x:y]) for x, y in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        sizes = self.link_ends[at + 1] - self.link_ends[at]
        return figures[:3] * keep, groups, np.diff(_starts(sizes)[bounds]), self.links[spans(self.link_ends[at], sizes)]


@lru_cache(maxsize=1)
def _aligner(a_model: bytes, b_model: bytes) -> Aligner:
    """One for each Python worker."""
    return Aligner(a_model, b_model)


def _aligned(documents: DataFrame, a_model: bytes, b_model: bytes, text_col: str) -> DataFrame:
    """A row for each document, and one for each block of neighbouring documents with its linked ``pairs`` and their counts."""
    row = F.struct(*(f"`{c}`" for c in documents.columns if c != text_col), F.lit(True).alias("there?"))
    taken = documents.select(F.col(f"`{text_col}`").cast("string").alias("text"), row.alias("row"))
    models = documents.sparkSession.sparkContext.broadcast((a_model, b_model))  # two files of fixed size
    fields = ["row", "block", "n_a", "n_b", "n_groups", "groups", "n_links", "links", "pairs", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models.value)
        block, filled, held, kind = TaskContext.get().partitionId() << 32, 0, np.zeros(0, np.int64), None

        def close() -> pa.RecordBatch:
            pairs = pa.array([list(aligner.pairs)[: len(held)]], pa.list_(pa.int64()))
            none = [pa.nulls(1, t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.binary())]
            return pa.RecordBatch.from_arrays([pa.nulls(1, kind), pa.array([block]), *none, pairs, pa.array([held.tolist()], pa.list_(pa.int64()))], fields)

        for batch in batches:
            kind = batch.column(1).type
            sizes = pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy()
            for start, end in parts(sizes, CHUNK_BYTES):
                size, rows = int(sizes[start:end].sum()), end - start
                if filled and filled + size > BLOCK_BYTES:
                    yield close()
                    block, filled, held = block + 1, 0, held[:0]
                filled += size
                figures, groups, n_links, links = aligner(batch.column(0).slice(start, rows).to_pylist())
                width = len(aligner.pairs) or 1
                once = np.unique(np.repeat(np.arange(rows), n_links) * width + links) % width
                held = np.bincount(once, minlength=width) + np.pad(held, (0, width - len(held)))
                packed = links.astype("<u2" if width <= 1 << 16 else "<u4")
                ends = _starts(n_links) * packed.itemsize
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(start, rows), pa.array(np.full(rows, block)), *map(pa.array, figures), pa.array(groups, pa.string()), pa.array(n_links),
                     pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(packed)]),
                     pa.nulls(rows, pa.list_(pa.int64())), pa.nulls(rows, pa.list_(pa.int64()))], fields)
        if filled:
            yield close()

    rest = StructType.fromDDL("block long, n_a long, n_b long, n_groups long, groups string, n_links long, links binary, pairs array<long>, counts array<long>")
    return taken.mapInArrow(run, StructType([StructField("row", taken.schema["row"].dataType), *rest.fields]))


def align_tokens(documents: DataFrame, a_model: bytes, b_model: bytes, text_col: str = "text", groups: Column | None = None) -> DataFrame:
    """Where the tokens of two tokenizers meet in each text, and how usual it is that they are linked.

    ``a_model`` is the content of a byte-level BPE's JSON file, ``b_model`` that of
    a SentencePiece model; both see the text after a space, without special tokens.
    An A and a B token are linked where their bytes overlap, and the count of a
    pair of ids is the number of rows that have it linked. Adds to the columns
    other than the text:

    * ``n_a``, ``n_b``, ``n_groups``: tokens of each, and groups between two common boundaries;
    * ``groups``: the groups in writing, ``a1,a2|b1;a3|b2,b3`` for two of them, or an
      expression of this column, such as a digest;
    * ``n_links``, ``n_best`` (links to the B id, or one of the B ids, that the A id is
      linked with in most rows) and ``count_sum`` (counts added up over the links).

    A text that is null, empty, or changed by a tokenizer's normalisation has no
    tokens. Repeated rows count separately, and null ids don't matter. Existing
    columns of these names are replaced.
    """
    spark = documents.sparkSession
    added = ["n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    path = scratch_path(spark, "aligned")
    found = _aligned(documents.drop(*added), a_model, b_model, text_col)
    found.withColumn("groups", F.col("groups") if groups is None else groups).write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(found.schema).parquet(path)

    held = stored.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "own")).select(
        "block", "place", F.col("own.pairs").alias("pair"), F.col("own.counts").alias("n")).where("n > 0")
    total = held.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.shiftright("pair", 32))
    most = total.groupBy("a").agg(F.max("n").alias("most"))  # one row for each id of the vocabulary at most
    total = total.join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))

    def look_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        place = pairs.column("place").to_numpy()
        counts, best = np.zeros((2, int(place.max(initial=-1)) + 1), np.int64)
        counts[place], best[place] = pairs.column("n").to_numpy(), pairs.column("best").to_numpy(zero_copy_only=False)
        sums = []
        for n, packed in zip(texts.column("n_links").to_pylist(), texts.column("links").to_pylist()):
            own = np.frombuffer(packed, f"<u{len(packed) // n}") if n else np.zeros(0, np.int64)
            sums.append((int(best[own].sum()), int(counts[own].sum())))
        sums = np.array(sums, np.int64).reshape(-1, 2)
        return texts.drop_columns(["block", "links"]).append_column("n_best", pa.array(sums[:, 0])).append_column("count_sum", pa.array(sums[:, 1]))

    texts = stored.where("pairs IS NULL").drop("pairs", "counts")
    looked = held.drop("n").join(total, "pair").select(F.col("block").alias("texts"), "place", "n", "best")
    schema = StructType(texts.drop("block", "links").schema.fields).add("n_best", "long").add("count_sum", "long")
    both = texts.groupBy("block").cogroup(looked.groupBy("texts")).applyInArrow(look_up, schema)
    return both.select("row.*", *added).drop("there?")

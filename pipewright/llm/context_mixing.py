"""Language-model score of texts by online logistic context mixing.

A text is a run of words and one end. The next word is predicted bit by bit: its
code is the first 16 bits of its hash. One predictor of a bit looks up how often
the word before was followed by words whose codes go on so, one how often any
word's code does, and one fills up the first's counts with the second's odds. A
mixer adds their log-odds with weights picked by how much the context has seen.
Words that share a code share its probability by their frequency.

The counts behind the word before are as many as the corpus has pairs of words,
so they are held nowhere as a whole. Each context belongs to a shard, picked by its
hash. A block of texts asks each shard once for each distinct pair, and tells
it in the same message how often training texts use the pair. A context's codes are
asked for in two steps, so that the followers of a very frequent word are spread
over many shards. Counts of words are asked for in the same way.

New words are spelled: their bytes are predicted bit by bit from hashed contexts
of one to four bytes, learned from the distinct words of the training texts.

Last, the price is refined within each text: experts give different shares of
the probability to spelling and to words seen earlier in the text, and compete
over the whole text, which adapts the score to its vocabulary and repetitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewright.llm import words
from pipewright.session import ensure_checkpoint_dir, scratch_path

#: Bytes of context of each predictor.
ORDERS = (1, 2, 4)
SLOT_BITS = 20
#: Observations in a context that make up its level of confidence.
LEVELS = np.array([0.5, 2.5, 12.5])
GATES = (len(LEVELS) + 1) ** 2
#: Shares of the probability that the experts give to earlier words of the text.
REPEAT_SHARES = (0.02, 0.1, 0.3, 0.8)
#: Shares of the rest that they give to the words of the training texts.
KNOWN_SHARES = (0.85, 0.98)
#: Neighbouring texts that make up a block, if none is longer than ``USUAL_BYTES``; longer ones get smaller blocks.
BLOCK_ROWS = 4096
USUAL_BYTES = 1 << 14
#: Size classes of texts; in the last one, each text is a block.
SIZES = BLOCK_ROWS.bit_length()
#: Bytes of text for each shard of the counts.
SHARD_BYTES = 1 << 23
#: Bits of a word's code that are asked for first, and then.
STEPS = (6, 10)
#: Observations behind a bit that make up its level of confidence, for words.
WORD_LEVELS = np.array([0.5, 1.5, 2.5, 4.5, 8.5, 16.5, 64.5], np.float32)
#: Bytes of words, and distinct pairs of words, that are priced at a time.
PART = 1 << 14

_SLOTS = 1 << SLOT_BITS
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SALTS = words.mix(np.arange(1, len(ORDERS) + 1, dtype=np.uint64))
_PRIOR = 0.4
#: What stands before a text's first word and after its last one, in place of a word's hash.
_START, _END = words.mix(np.array([1, 2], np.uint64))
_CONTEXT = np.uint64((1 << 57) - (1 << 17))


def spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the given words, lower-cased, each followed by a space; and where each word starts in them."""
    sizes = ends - starts + 1
    first = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) + np.repeat(starts - first, sizes)
    out = words.LOWER[data[np.minimum(place, max(0, len(data) - 1))]] if len(data) else np.zeros(len(place), np.uint8)
    out[first + sizes - 1] = 32
    return out, first


def contexts(text: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each predictor's context before each byte: a row for each predictor."""
    n = len(text)
    begins = np.repeat(first, np.diff(np.append(first, n)))
    depth = np.arange(n) - begins
    out = np.zeros((len(ORDERS), n), np.uint64)
    codes = text.astype(np.uint64) + np.uint64(1)
    for k, order in enumerate(ORDERS):
        for back in range(1, order + 1):
            out[k, back:] = np.where(depth[back:] >= back, out[k, back:] * np.uint64(0x100000001B3) + codes[:-back], out[k, back:])
        out[k] = words.mix(out[k] + _SALTS[k])
    return out


def slots(hashes: np.ndarray, node: np.ndarray) -> np.ndarray:
    """The table slot of each context at a node of the byte's bits."""
    return (((hashes + node.astype(np.uint64)) * _STEP) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _bits(text: np.ndarray):
    """Each bit's number, the bits before it with a leading 1, and its value, for all bytes."""
    for i in range(8):
        yield (1 << i) | (text >> (8 - i) if i else np.zeros_like(text)), (text >> (7 - i)) & 1


def count_bits(text: np.ndarray, first: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Counts of zeros and ones for each predictor and slot, each word counted ``weight`` times."""
    out = np.zeros((len(ORDERS), 2 * _SLOTS), np.float32)
    each = np.repeat(weight, np.diff(np.append(first, len(text)))).astype(np.float64)
    hashes = contexts(text, first)
    for node, bit in _bits(text.astype(np.int64)):
        for k in range(len(ORDERS)):
            out[k] += np.bincount(2 * slots(hashes[k], node) + bit, each, 2 * _SLOTS)
    return out


class Gates:
    """Mixing weights for each gate, learned online by Newton steps.

    Inputs are log-odds in favour of the bit that came, so a bit's probability
    is the logistic function of their weighted sum.
    """

    def __init__(self, gates: int, inputs: int, start: float):
        self.weights = np.full((gates, inputs), start)
        self.curvature = np.tile(np.eye(inputs), (gates, 1, 1))

    def odds(self, gate: np.ndarray, inputs: list[np.ndarray]) -> np.ndarray:
        weights = self.weights.T.astype(np.float32).copy()
        return np.clip(sum(w[gate] * x for w, x in zip(weights, inputs)), -30, 30)

    def learn(self, gate: np.ndarray, inputs: list[np.ndarray], n: np.ndarray | None = None) -> None:
        """One step for some bits, each seen ``n`` times."""
        chance = 1 / (1 + np.exp(-self.odds(gate, inputs)))
        error = (1 - chance) if n is None else (1 - chance) * n
        order = np.argsort(gate.astype(np.uint8), kind="stable")
        edges = np.searchsorted(gate[order], np.arange(len(self.weights) + 1))
        x, error, scaled = np.stack(inputs, axis=1)[order], error[order], (error * chance)[order]
        slope = np.zeros_like(self.weights)
        for g in np.flatnonzero(np.diff(edges)):
            own = slice(edges[g], edges[g + 1])
            slope[g] = error[own] @ x[own]
            self.curvature[g] += (x[own] * scaled[own, None]).T @ x[own]
        self.weights += np.linalg.solve(self.curvature, slope[..., None])[..., 0]


class Mixer:
    """The spelling predictors' tables and the mixing weights."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.reshape(len(ORDERS), _SLOTS, 2)
        self.weights = np.full((GATES, len(ORDERS)), 0.3)

    @classmethod
    def of(cls, log_odds: np.ndarray, level: np.ndarray, weights: np.ndarray) -> Mixer:
        """A mixer that only prices, without the counts."""
        self = cls.__new__(cls)
        self.log_odds, self.level, self.weights = log_odds, level, weights
        return self

    @cached_property
    def log_odds(self) -> np.ndarray:
        return np.log((self.counts[..., 1] + _PRIOR) / (self.counts[..., 0] + _PRIOR)).astype(np.float32)

    @cached_property
    def level(self) -> np.ndarray:
        return np.searchsorted(LEVELS, self.counts.sum(axis=2)).astype(np.uint8)

    def price(self, text: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The natural logarithm of each word's probability."""
        out, weights = np.zeros(len(first)), self.weights.T.astype(np.float32).copy()
        sizes = np.diff(np.append(first, len(text)))
        ends = np.cumsum(sizes)
        a = 0
        while a < len(first):
            b = max(a + 1, int(np.searchsorted(ends, first[a] + PART, side="right")))
            part = text[first[a] : ends[b - 1]].astype(np.int64)
            own = first[a:b] - first[a]
            hashes, cost = contexts(part.astype(np.uint8), own), np.zeros(len(part), np.float32)
            for node, bit in _bits(part):
                at = [slots(h, node) for h in hashes]
                gate = self.level[-1][at[-1]] * np.uint8(len(LEVELS) + 1) + self.level[-2][at[-2]]
                total = np.zeros(len(part), np.float32)
                for k in range(len(ORDERS)):
                    total += self.log_odds[k][at[k]] * weights[k][gate]
                total[bit == 1] *= -1
                cost -= np.log1p(np.exp(np.minimum(total, 60)))
            out[a:b] = np.add.reduceat(cost, own)
            a = b
        return out

    def learn(self, gates: Gates, text: np.ndarray, first: np.ndarray) -> None:
        """One online pass over distinct words, a part at a time.

        Each word is taken out of the counts before it is predicted, so it is
        priced like a new one.
        """
        ends = np.append(first[1:], len(text))
        a = 0
        while a < len(first):
            b = max(a + 1, int(np.searchsorted(ends, first[a] + PART, side="right")))
            part, own = text[first[a] : ends[b - 1]], first[a:b] - first[a]
            hashes = contexts(part, own)
            for node, bit in _bits(part.astype(np.int64)):
                inputs, levels = [], []
                for k in range(len(ORDERS)):
                    n = self.counts[k].view(np.complex64).ravel()[slots(hashes[k], node)]  # both counts in one look-up
                    came, other = np.where(bit == 1, n.imag, n.real) - 1, np.where(bit == 1, n.real, n.imag)
                    inputs.append(np.log((came + _PRIOR) / (other + _PRIOR)))
                    levels.append(np.searchsorted(LEVELS, came + other))
                levels = levels[-2:]
                gates.learn(levels[1] * (len(LEVELS) + 1) + levels[0], inputs)
            a = b


def pair_keys(own: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of the texts, their ends included: the keys of its code's two steps after the word before it.

    A key is a hash of the context in 40 bits, the number of the step in one, and the
    code up to that step in 16.
    """
    code = np.insert(own, rows[1:], _END) >> np.uint64(48)
    before = np.insert(own, rows[:-1], _START)
    high = code >> np.uint64(STEPS[1])
    second = words.mix(before * _STEP + high + np.uint64(1))
    return before & _CONTEXT | high, second & _CONTEXT | np.uint64(1 << 16) | code


def distinct(arrays: list[np.ndarray]) -> np.ndarray:
    """The distinct values of the arrays in order."""
    values = np.concatenate(arrays)
    values.sort()
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def merged(keys: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's counts.

    Each array of keys is in order. They are merged a range of keys at a time, so
    that only the result grows with them.
    """
    size = sum(map(len, keys))
    found, total, filled = np.empty(size, np.uint64), np.empty(size, np.int64), 0
    some = np.sort(np.concatenate([k[::64] for k in keys]))[PART // 8 :: PART // 8]
    edges = [np.concatenate([[0], np.searchsorted(k, some), [len(k)]]) for k in keys]
    for i in range(len(some) + 1):
        own = np.concatenate([k[e[i] : e[i + 1]] for k, e in zip(keys, edges)])
        order = np.argsort(own)
        own = own[order]
        begin = np.flatnonzero(np.append(True, own[1:] != own[:-1])[: len(own)])
        place = slice(filled, filled + len(begin))
        found[place] = own[begin]
        total[place] = np.add.reduceat(np.concatenate([x[e[i] : e[i + 1]] for x, e in zip(n, edges)])[order], begin, dtype=np.int64)
        filled += len(begin)
    return found[:filled], total[:filled]


def by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the keys by the shard of their context, and where each shard begins and ends in it."""
    shard = np.empty(len(keys), np.min_scalar_type(shards))
    for a in range(0, len(keys), PART):
        shard[a : a + PART] = words.mix(keys[a : a + PART] >> np.uint64(17)) % np.uint64(shards)
    return np.argsort(shard, kind="stable"), np.append(0, np.cumsum(np.bincount(shard, minlength=shards)))


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers of 64 bits as their first, second ... bytes, as many as the largest needs, after the number of these."""
    used = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return bytes([used]) + np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8)[:, :used].T.tobytes()


def unpack(data: bytes | pa.Buffer) -> np.ndarray:
    data = np.frombuffer(data, np.uint8)
    parts = data[1:].reshape(data[0], -1)
    out = np.zeros((parts.shape[1], 8), np.uint8)
    out[:, : len(parts)] = parts.T
    return out.view(np.uint64).ravel()


def code_prices(keys: np.ndarray, n: np.ndarray, below: np.ndarray) -> np.ndarray:
    """The natural logarithm of the probability of each key's last step in its context.

    ``keys`` are distinct and in order and hold all that training texts have seen in
    their contexts, ``n`` times each; ``below[c]`` is the number of training tokens
    with codes less than c.
    """
    out = np.zeros(len(keys), np.float32)
    second = (keys >> np.uint64(16) & np.uint64(1)).astype(bool)
    for rows, width, after in ((np.flatnonzero(~second), STEPS[0], STEPS[1]), (np.flatnonzero(second), STEPS[1], 0)):
        if len(rows):
            out[rows] = _step_prices(keys[rows], n[rows], below, width, after)
    return out


def _step_prices(keys: np.ndarray, n: np.ndarray, below: np.ndarray, width: int, after: int) -> np.ndarray:
    """Prices of a step of ``width`` bits with ``after`` bits of the code behind it.

    The mixing weights are learned on the same counts, each token taken out of
    them before it is predicted.
    """
    # Tokens of all contexts whose codes begin like the step's first i bits, and all bits before it.
    usual = [np.diff(below[:: 1 << (after + width - i)]).astype(np.float32) for i in range(width + 1)]
    out = np.zeros(len(keys), np.float32)

    def bits(keys: np.ndarray, n: np.ndarray, a: int, b: int, less: int):
        """The rows from a to b of each bit whose context has been seen, with their gates and inputs."""
        # All keys of a context follow each other, 2**width at most.
        step, one = np.uint64(width), np.uint64(1)
        low, high = np.searchsorted(keys, np.array([keys[a] >> step << step, (keys[b - 1] >> step) + one << step]))
        near, count = keys[low:high], n[low:high]
        seen = np.empty((width + 1, b - a), np.float32)  # tokens of the context whose codes share the first i bits of the step
        seen[width] = n[a:b]
        for i in range(width):
            node = near >> np.uint64(width - i)
            begin = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            seen[i] = np.repeat(np.add.reduceat(count, begin), np.diff(np.append(begin, len(near))))[a - low : b - low]
        code, rows = (keys[a:b] & np.uint64(0xFFFF)).astype(np.int32), np.arange(b - a)
        for i in range(width):
            total = seen[i][rows] - less
            live = total > 0
            if not less:
                # Nothing has followed here: the rest of the step is as likely as after any word.
                ended = code[rows[~live]]
                out[a + rows[~live]] += np.log((usual[width][ended] + _PRIOR) / (usual[i][ended >> (width - i)] + _PRIOR * (1 << (width - i))))
            rows, total = rows[live], total[live]
            if not len(rows):
                return
            part, own = seen[i + 1][rows] - less, code[rows]
            came = usual[i + 1][own >> (width - i - 1)]
            odds = (np.maximum(came - less, 0) + _PRIOR) / (usual[i][own >> (width - i)] - came + _PRIOR)
            share, rest = odds / (1 + odds), total - part
            yield a + rows, np.searchsorted(WORD_LEVELS, total), [np.log(odds), np.log((part + _PRIOR) / (rest + _PRIOR)), np.log((part + share) / (rest + 1 - share))]

    gates = Gates(len(WORD_LEVELS) + 1, 3, 0.3)
    used, times = keys[n > 0], n[n > 0]
    for a in range(0, len(used), PART):
        for rows, gate, inputs in bits(used, times, a, min(a + PART, len(used)), 1):
            gates.learn(gate, inputs, times[rows].astype(np.float32))
    del used, times
    for a in range(0, len(keys), PART):
        for rows, gate, inputs in bits(keys, n, a, min(a + PART, len(keys)), 0):
            out[rows] -= np.log1p(np.exp(-gates.odds(gate, inputs)))
    return out


def text_scores(price: np.ndarray, follow: np.ndarray, word: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The natural logarithm of each text's probability.

    For each token: the logarithm of its spelling's probability, its probability
    after the word before, which is 0 for new words only, and its number; text i
    holds the tokens from ``rows[i]`` to ``rows[i + 1]``, one at least. Only new
    words are spelled.
    """
    n, sizes = len(word), np.diff(rows)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(n) - rows[:-1][row]
    order = np.argsort(row * (int(word.max()) + 1) + word, kind="stable")
    new = np.ones(n, bool)
    new[1:] = (word[order[1:]] != word[order[:-1]]) | (row[order[1:]] != row[order[:-1]])
    begin = np.flatnonzero(new)
    before = np.empty(n, np.int64)  # earlier occurrences of the same word in the text
    before[order] = np.arange(n) - np.repeat(begin, np.diff(np.append(begin, n)))
    repeated = before / np.maximum(place, 1)
    # A very long word's probability is too small for a number, so part of its logarithm is added at the end.
    rest = np.where(follow == 0, np.minimum(price + 600, 0), 0)
    own = np.where(follow == 0, np.exp(price - rest), 0)
    rest = np.add.reduceat(np.where(before == 0, rest, 0), rows[:-1])
    totals = []
    for known in KNOWN_SHARES:
        fresh = (1 - known) * own + known * follow
        for again in REPEAT_SHARES:
            share = np.where(place > 0, again, 0)
            totals.append(np.add.reduceat(np.log(fresh + share * (repeated - fresh)), rows[:-1]))
    best = np.max(totals, axis=0)
    return best + np.log(np.mean([np.exp(t - best) for t in totals], axis=0)) + rest


def _tokens(column: pa.Array) -> Iterator[tuple[words.Chunk, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for chunk in words.chunks(column):
        starts, ends, rows = words.word_bounds(chunk)
        yield chunk, starts, ends, rows, words.span_hashes(chunk.data, starts, ends)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[pa.Array, pa.Array]]]]:
    """Each block's number, and its texts in parts, each with the values of the column between.

    Blocks of texts of one size class follow each other; those of different ones are mixed.
    """
    waiting: dict[int, tuple[int, list]] = {}
    for batch in batches:
        block = batch.column(0).to_numpy()
        for number in np.unique(block).tolist():
            size = number % SIZES
            if size in waiting and waiting[size][0] != number:
                yield waiting.pop(size)
            rows = pa.array(np.flatnonzero(block == number))
            waiting.setdefault(size, (number, []))[1].append((batch.column(2).take(rows), batch.column(1).take(rows)))
    yield from waiting.values()


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids and texts of each block, compressed."""
    for block, parts in _blocks(batches):
        for texts, ids in parts:
            sink = pa.BufferOutputStream()
            part = pa.record_batch({"id": ids, "text": texts})
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(part)
            yield pa.record_batch({"block": pa.array([block], pa.int64()), "data": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def _packed(block: int, keys: np.ndarray, n: np.ndarray, shards: int, pack_keys) -> Iterator[pa.RecordBatch]:
    """A block's questions: for each shard, its keys as ``pack_keys`` gives them for their places, and their training counts."""
    order, edges = by_shard(keys, shards)
    some = np.flatnonzero(np.diff(edges))
    step = 1 + len(some) * PART // max(1, len(keys))  # shards that are sent at a time
    for a in range(0, len(some), step):
        own = some[a : a + step]
        places = [order[edges[i] : edges[i + 1]] for i in own]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(own), block)), pa.array(own), pa.array([pack_keys(x) for x in places], pa.binary()),
             pa.array([pack(n[x].astype(np.uint64)) for x in places], pa.binary())], ["block", "shard", "keys", "counts"])


def _ask_words(shards: int):
    """Questions for the counts of each block's distinct words; a key is the word's spelling and a space."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, parts in _blocks(batches):
            hashes, used, spelt = [], [], []
            for texts, train in parts:
                train = train.to_numpy(zero_copy_only=False).astype(bool)
                for chunk, starts, ends, rows, own in _tokens(texts):
                    found, first, which = np.unique(own, return_index=True, return_inverse=True)
                    hashes.append(found)
                    used.append(np.bincount(which, np.repeat(train[chunk.first : chunk.first + len(chunk)], np.diff(rows)), len(found)))
                    data = words.LOWER[chunk.data].tobytes()
                    spelt += [data[i:j] for i, j in zip(starts[first].tolist(), ends[first].tolist())]
            found, first, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
            yield from _packed(block, found, np.bincount(which, np.concatenate(used), len(found)), shards,
                               lambda places: b" ".join([*(spelt[i] for i in first[places].tolist()), b""]))

    return ask


def _ask_pairs(shards: int):
    """Questions for the prices of each block's distinct pairs of words."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, parts in _blocks(batches):
            keys, used = [], []
            for texts, train in parts:
                train = train.to_numpy(zero_copy_only=False).astype(bool)
                for chunk, _, _, rows, own in _tokens(texts):
                    each = np.repeat(train[chunk.first : chunk.first + len(chunk)], np.diff(rows) + 1)
                    found, which = np.unique(np.concatenate(pair_keys(own, rows)), return_inverse=True)
                    keys.append(found)
                    used.append(np.bincount(which, np.tile(each, 2), len(found)).astype(np.uint32))
            found, n = merged(keys, used)
            del keys, used
            yield from _packed(block, found, n, shards, lambda places: pack(np.diff(found[places], prepend=np.uint64(0))))

    return ask


def _spelt(joined: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words that are each followed by a space: their bytes, where each starts, and their hashes."""
    text = np.frombuffer(joined, np.uint8)
    ends = np.flatnonzero(text == 32)
    first = np.append(0, ends + 1)[:-1]
    return text, first, words.span_hashes(text, first, ends)


def _count_words(asked: pa.Table) -> pa.Table:
    """Answers a shard's questions about words, and adds a row without a block: its training words and their counts."""
    spelt = [_spelt(k) for k in asked.column("keys").to_pylist()]
    hashes = np.concatenate([h for _, _, h in spelt])
    found, place, which = np.unique(hashes, return_index=True, return_inverse=True)
    n = np.bincount(which, np.concatenate([unpack(c) for c in asked.column("counts").to_pylist()]), len(found)).astype(np.uint64)
    answers = [pack(x) for x in np.split(n[which], np.cumsum([len(h) for _, _, h in spelt])[:-1])]
    every = b"".join(asked.column("keys").to_pylist()).split(b" ")
    learned = np.flatnonzero(n)
    return pa.table({"block": pa.array([*asked.column("block").to_pylist(), None], pa.int64()), "shard": pa.array([*asked.column("shard").to_pylist(), None], pa.int64()),
                     "words": pa.array([None] * len(answers) + [b" ".join([*(every[i] for i in place[learned].tolist()), b""])], pa.binary()),
                     "data": pa.array([*answers, pack(n[learned])], pa.binary())})


def _code_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each code of a shard's words: the number of its training tokens and of its distinct words."""
    for batch in batches:
        for joined, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            code = (_spelt(joined)[2] >> np.uint64(48)).astype(np.int64)
            kinds, n = np.bincount(code, minlength=1 << 16), np.bincount(code, unpack(counts), 1 << 16).astype(np.int64)
            some = np.flatnonzero(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(n[some]), pa.array(kinds[some])], ["code", "n", "kinds"])


def _price_pairs(below: np.ndarray):
    """Answers a shard's questions about pairs: the prices of each block's keys, in their order."""
    def answer(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k.as_buffer()), dtype=np.uint64) for k in asked.column("keys")]
        found, n = merged(keys, [unpack(c.as_buffer()).astype(np.uint32) for c in asked.column("counts")])
        prices = code_prices(found, n, below).astype(np.float16)
        return pa.table({"block": asked.column("block"), "shard": asked.column("shard"),
                         "data": pa.array([prices[np.searchsorted(found, k)].tobytes() for k in keys], pa.binary())})

    return answer


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bit counts of a partition's words, each counted once, cut into slices."""
    total = None
    for batch in batches:
        for joined in batch.column(0).to_pylist():
            text, first, _ = _spelt(joined)
            if len(first):
                own = count_bits(text, first, np.ones(len(first)))
                total = own if total is None else total + own
    if total is not None:
        slices = total.reshape(-1, 1 << 16)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(slices))), pa.array([s.tobytes() for s in slices], pa.binary())], ["slice", "counts"])


def _add(table: pa.Table) -> pa.Table:
    total = np.zeros(1 << 16, np.float32)
    for counts in table.column("counts"):
        total += np.frombuffer(counts.as_buffer(), np.float32)
    return pa.table({"slice": table.column("slice")[:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _bit_counts(vocabulary: DataFrame) -> np.ndarray:
    """Sum the tables of all partitions, first in groups, so that no task gets more than a part of them."""
    kind = "slice long, counts binary"
    parts = vocabulary.select("words").mapInArrow(_tables, kind)
    some = parts.withColumn("part", F.spark_partition_id() % 16).groupBy("slice", "part").applyInArrow(_add, kind)
    out = np.zeros((len(ORDERS) * 2 * _SLOTS >> 16, 1 << 16), np.float32)
    for r in some.groupBy("slice").applyInArrow(_add, kind).toLocalIterator():  # tables have a fixed size
        out[r["slice"]] = np.frombuffer(r["counts"], np.float32)
    return out


def _fit_spelling(vocabulary: DataFrame) -> Mixer:
    """A mixer whose weights are learned from all words of the training texts.

    Each task learns from its own words; the mean of their weights counts each by
    its curvature, that is, by how much it has learned.
    """
    mixer = Mixer(_bit_counts(vocabulary))
    counts = vocabulary.sparkSession.sparkContext.broadcast(mixer.counts)  # of a fixed size

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, gates = Mixer(counts.value), Gates(GATES, len(ORDERS), 0.3)
        for batch in batches:
            for joined in batch.column(0).to_pylist():
                own.learn(gates, *_spelt(joined)[:2])
        pull = (gates.curvature @ gates.weights[..., None])[..., 0]
        sums = np.concatenate([gates.curvature.ravel(), pull.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["place", "value"])

    learned = vocabulary.select("words").mapInArrow(learn, "place long, value double")
    sums = learned.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toPandas()["value"].to_numpy(float)
    if len(sums):
        size = GATES * len(ORDERS)
        mixer.weights = np.linalg.solve(sums[:-size].reshape(GATES, len(ORDERS), -1), sums[-size:].reshape(GATES, -1, 1))[..., 0]
    return mixer


def score_texts(documents: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each whole text by a model learned from the rows where ``training`` holds.

    Returns for each input row, repeated rows included: ``id_col``; ``n_tokens``
    (words and one end); ``n_known`` (tokens that training texts hold);
    ``train_tokens`` (tokens of all training texts); ``base_score`` (log10
    probability by smoothed token frequency alone); ``score`` (by the model) and
    ``bits_per_byte``. A null text counts as empty: only its end is scored. Where
    ``training`` is null the row isn't learned from. Other columns are ignored.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)

    def stored(frame: DataFrame, name: str) -> DataFrame:
        """Written in columns, which takes a fraction of a checkpoint's room."""
        path = scratch_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    # Ids count a partition's rows, so a block is a run of neighbouring rows and needs no shuffle to be named.
    # Each doubling of a text's size halves the rows of its block, which bounds a block's bytes.
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    size = F.least(F.ceil(F.log2(F.greatest(F.octet_length(text) / USUAL_BYTES, F.lit(1.0)))), F.lit(SIZES - 1)).cast("int")
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.coalesce(training, F.lit(False)).alias("train"), text.alias("text"),
                            size.alias("size"), F.col(id_col).alias("id"))
    rows = rows.select(F.expr(f"(row div shiftright({BLOCK_ROWS}, size)) * {SIZES} + size").alias("block"), "train", "text", "id")
    size = documents.agg(F.sum(F.octet_length(text)).alias("bytes"), F.count_if(F.coalesce(training, F.lit(False))).alias("texts")).first()
    texts, shards = size["texts"], 1 + (size["bytes"] or 0) // SHARD_BYTES
    blocks, questions = rows.select("block", "train", "text"), "block long, shard long, keys binary, counts binary"
    counted = stored(blocks.mapInArrow(_ask_words(shards), questions).groupBy("shard").applyInArrow(
        _count_words, "block long, shard long, words binary, data binary"), "word-counts")
    vocabulary = counted.where("block IS NULL").select("words", "data")

    # There are 2**16 codes, whatever the vocabulary.
    codes = vocabulary.mapInArrow(_code_counts, "code long, n long, kinds long").groupBy("code").agg(F.sum("n").alias("n"), F.sum("kinds").alias("kinds")).toPandas()
    total, vocabulary_size = int(codes["n"].sum()) + texts, int(codes["kinds"].sum()) + (texts > 0)
    usual = np.bincount(codes["code"].to_numpy(np.int64), codes["n"].to_numpy(float), 1 << 16)
    usual[int(_END >> np.uint64(48))] += texts
    below = np.append(0, np.cumsum(usual))

    mixer = _fit_spelling(vocabulary)
    model = spark.sparkContext.broadcast((mixer.log_odds, mixer.level, mixer.weights))  # of a fixed size
    priced = blocks.mapInArrow(_ask_pairs(shards), questions).groupBy("shard").applyInArrow(_price_pairs(below), "block long, shard long, data binary")
    answers = counted.where("block IS NOT NULL").select("block", "shard", "data", F.lit("words").alias("kind")).unionByName(priced.withColumn("kind", F.lit("pairs")))
    packed = rows.select("block", "id", "text").mapInArrow(_pack_texts, "block long, data binary")
    answers = answers.unionByName(packed.withColumn("kind", F.lit("texts")), allowMissingColumns=True)

    def score(found: pa.Table) -> pa.Table:
        found = found.sort_by("shard")
        about_words, about_pairs, packed = (found.filter(pc.equal(found.column("kind"), x)).column("data").to_pylist() for x in ("words", "pairs", "texts"))
        texts_of = pa.concat_tables([pa.ipc.open_stream(x).read_all() for x in packed])
        parts = [x for part in texts_of.column("text").chunks for x in _tokens(part)]
        keys = distinct([own for *_, own in parts])
        counts = np.zeros(len(keys) + 1, np.int64)
        counts[by_shard(keys, shards)[0]] = np.concatenate([unpack(x) for x in about_words] or [keys])
        counts[-1] = texts
        asked = [np.unique(np.concatenate(pair_keys(own, bounds)), return_inverse=True) for *_, bounds, own in parts]
        asked = [(own_pairs, which.astype(np.int32)) for own_pairs, which in asked]
        pairs = distinct([own_pairs for own_pairs, _ in asked])
        code = np.empty(len(pairs), np.float16)
        code[by_shard(pairs, shards)[0]] = np.frombuffer(b"".join(about_pairs), np.float16)
        base = np.log10((counts + 1) / (total + vocabulary_size + 1))
        within = counts / np.maximum(1, usual[np.append(keys, _END) >> np.uint64(48)])  # the word's share of its code
        speller, prices = Mixer.of(*model.value), np.zeros(len(keys) + 1)
        prices[-1] = speller.price(np.array([32], np.uint8), np.zeros(1, np.int64))[0]

        out = []
        for (chunk, starts, ends, bounds, own), (own_pairs, which) in zip(parts, asked):
            word = np.searchsorted(keys, own)
            new, first = np.unique(np.where(counts[word] == 0, word, -1), return_index=True)
            new, first = new[new >= 0], first[new >= 0]
            if len(new):
                prices[new] = speller.price(*spelled(chunk.data, starts[first], ends[first]))
            token = np.insert(word, bounds[1:], len(keys))
            edges = bounds + np.arange(len(chunk) + 1)
            follow = np.exp(code[np.searchsorted(pairs, own_pairs)].astype(float)[which].reshape(2, -1).sum(axis=0)) * within[token]
            total_score = text_scores(prices[token], follow, token, edges) / np.log(10)
            out.append((np.diff(edges), np.add.reduceat((counts[token] > 0).astype(np.int64), edges[:-1]),
                        np.add.reduceat(base[token], edges[:-1]), total_score, -total_score * np.log2(10) / (np.diff(chunk.offsets) + 1)))
        columns = [np.concatenate(c) for c in zip(*out)]
        return pa.table([texts_of.column("id"), *columns], ["id", "n_tokens", "n_known", "base_score", "score", "bits_per_byte"])

    kind = documents.schema[id_col].dataType.simpleString()
    scored = answers.groupBy("block").applyInArrow(
        score, f"id {kind}, n_tokens long, n_known long, base_score double, score double, bits_per_byte double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte")

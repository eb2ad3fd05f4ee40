"""Score texts by masked pseudo-likelihood: how well its neighbours predict each token.

Tokens are words (runs of letters and digits, A-Z taken as a-z), single punctuation marks, and
single characters of scripts that don't part words by spaces.  A window is a hidden token, known by
``TOKEN_BITS`` bits of its hash, and its neighbour on either side, known by ``SIDE_BITS``; there
is no fixed vocabulary.  A network gives each possible token a probability, seeing only its
neighbours.  A text's score is the sum of the log-probabilities of all its tokens.

The windows of all texts are counted first, in a table that grows with the corpus.  Learners on
the cluster then each train a copy of the network on their share of it, and the copies are
averaged, ``ROUNDS`` times.

A null or empty text has no tokens, the sum 0 and no mean.  Repeated rows get equal scores and
count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierboard.llm.tables import stored
from tierboard.llm.textblocks import blocks, mix, word_hashes

DIGITS, DIGIT_BITS = 6, 5
TOKEN_BITS = DIGITS * DIGIT_BITS
SIDE_BITS = 17
EDGE = 0  # beside the first and the last token of a text
ROWS = 1 << 18
HIDDEN = 16
ROUNDS = 2
BATCH = 2048
LEAST_STEPS = 100
SCORED_AT_ONCE = 1024
SLICE = 1 << 12
FLUSH = 1 << 22
PART_BITS = 12  # the window table has 4,096 parts, so that one is small enough to be merged in memory
ROWS_AT_ONCE = 256

_ONES = np.ones(1 << DIGIT_BITS, np.float32)  # a product with it sums short rows faster than sum()

SPACE, LETTER, ALONE = range(3)
_KIND_OF = np.full(256, ALONE, np.uint8)  # by a character's first byte
_KIND_OF[[32, 9, 10, 11, 12, 13]] = SPACE
_KIND_OF[48:58] = _KIND_OF[65:91] = _KIND_OF[97:123] = LETTER
_KIND_OF[0xC3:0xE2] = LETTER
_UNSPACED = np.zeros(1 << 16, bool)  # by the first two bytes: Thai, Lao, Tibetan; Myanmar; Khmer
for _a, _b in ((0xE0B8, 0xE0C0), (0xE180, 0xE183), (0xE19E, 0xE1A0)):
    _UNSPACED[_a:_b] = True


def text_windows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: each token's window as a number, tokens and characters of each text.

    The number has the left neighbour in its highest bits, then the right one, then the token.
    """
    for block in blocks(column, lower=True):
        data, bounds = block.data, block.bounds
        at = np.flatnonzero((data & 0xC0) != 0x80)  # first bytes of characters
        lead = data[at]
        kind = _KIND_OF[lead]
        long = np.flatnonzero((lead == 0xE0) | (lead == 0xE1))
        kind[long[_UNSPACED[lead[long].astype(np.int64) << 8 | data[at[long] + 1]]]] = ALONE
        firsts = np.searchsorted(at, bounds)
        inside = np.append(False, (kind[1:] == LETTER) & (kind[:-1] == LETTER))[:len(at)]
        inside[firsts[firsts < len(at)]] = False
        cuts = np.flatnonzero(~inside)
        places = np.append(at[cuts], len(data))
        real = kind[cuts] != SPACE
        starts = places[:-1][real]
        tokens = word_hashes(data, starts, places[1:][real])
        sizes = np.diff(np.searchsorted(starts, bounds))
        line = np.full(len(tokens) + len(sizes) + 1, EDGE, np.uint64)  # an edge between texts
        places = np.arange(len(tokens)) + np.repeat(np.arange(len(sizes)), sizes) + 1
        line[places] = tokens >> np.uint64(64 - SIDE_BITS)
        sides = line[places - 1] << np.uint64(SIDE_BITS) | line[places + 1]
        yield sides << np.uint64(TOKEN_BITS) | tokens & np.uint64((1 << TOKEN_BITS) - 1), sizes, np.diff(firsts)


def _aligned(weights: np.ndarray) -> np.ndarray:
    """A copy whose rows, of 64 bytes, each lie in one cache line: they are read in no order."""
    room = np.empty(4 * weights.size + 64, np.uint8)
    copy = room[-room.ctypes.data % 64:][:4 * weights.size].view(np.float32).reshape(weights.shape)
    copy[:] = weights
    return copy


def _numbered(rows: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of ``rows``, and which of them each entry is; ``place`` is room for a number by value."""
    count = np.arange(len(rows))
    place[rows] = count  # of equal values one stays
    met = rows[place[rows] == count]
    place[met] = count[:len(met)]
    return met, place[rows]


class WindowNetwork:
    """Hidden token from its neighbours: hashed embeddings, tanh, and a softmax for each digit of the token.

    A digit is predicted from the neighbours and the digits before it, so the probabilities of
    all tokens sum to one.  ``weights`` has a row for each hashed feature, then one for each
    value of each digit.
    """

    def __init__(self, weights: np.ndarray | None = None) -> None:
        shape = (ROWS + (DIGITS << DIGIT_BITS), HIDDEN)
        self.weights = _aligned(np.random.default_rng(0).normal(0, 0.2, shape) if weights is None else weights)

    def _odds(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Feature rows, hidden units, odds of all digit values, and where the true ones are."""
        token = windows & np.uint64((1 << TOKEN_BITS) - 1)
        sides = windows >> np.uint64(TOKEN_BITS)
        up_to = [token >> np.uint64(DIGIT_BITS * (DIGITS - i)) for i in range(DIGITS + 1)]
        features = np.stack([*up_to[:-1], sides >> np.uint64(SIDE_BITS), sides & np.uint64((1 << SIDE_BITS) - 1)])
        places = np.arange(DIGITS + 2, dtype=np.uint64)[:, None] << np.uint64(TOKEN_BITS)
        rows = (mix(features + places + np.uint64(1)) & np.uint64(ROWS - 1)).astype(np.int64)
        seen = self.weights.take(rows, axis=0)
        hidden = seen[:DIGITS]
        hidden += seen[DIGITS] + seen[DIGITS + 1]
        np.tanh(hidden, out=hidden)
        out = self.weights[ROWS:].reshape(DIGITS, -1, HIDDEN)
        odds = hidden @ np.ascontiguousarray(out.transpose(0, 2, 1))
        if not np.abs(out).sum(axis=2).max() < 40:  # hidden units are at most 1, so small weights can't overflow
            odds -= odds.max(axis=2, keepdims=True)
        np.exp(odds, out=odds)
        digits = (np.stack(up_to[1:]) & np.uint64((1 << DIGIT_BITS) - 1)).astype(np.int64).ravel()
        return rows, hidden, odds, digits + (np.arange(len(digits)) << DIGIT_BITS)

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """As ``_odds``, with probabilities in place of odds."""
        rows, hidden, odds, true = self._odds(windows)
        odds /= (odds @ _ONES)[:, :, None]
        return rows, hidden, odds, true

    def log_probability(self, windows: np.ndarray) -> np.ndarray:
        found = [np.zeros(0)]
        for a in range(0, len(windows), SCORED_AT_ONCE):
            _, _, odds, true = self._odds(windows[a:a + SCORED_AT_ONCE])
            chances = odds.ravel()[true].reshape(DIGITS, -1) / (odds @ _ONES)
            found.append(np.log(chances + 1e-30).sum(axis=0))
        return np.concatenate(found)

    def train(self, windows: np.ndarray, counts: np.ndarray, rate: float, seed: int) -> np.ndarray:
        """Pass over all windows, weighted by their counts; returns how much each row of weights was used.

        Few windows are passed over repeatedly, for ``LEAST_STEPS`` steps.  Each row has its own
        step size (Adagrad), so that rare tokens learn as well.
        """
        rng = np.random.default_rng(seed)
        used, squares = np.zeros((2, len(self.weights)), np.float32)
        place = np.empty(ROWS, np.int64)
        halves = np.arange((DIGITS + 2) * BATCH * HIDDEN // 2).reshape(-1, HIDDEN // 2)
        whole_rows = self.weights.view(f"V{4 * HIDDEN}").ravel()  # numpy copies such items faster than rows of numbers
        share = (counts / counts.mean()).astype(np.float32)
        out = self.weights[ROWS:].reshape(DIGITS, -1, HIDDEN)
        for _ in range(-(-LEAST_STEPS * min(BATCH, len(windows)) // len(windows))):
            order = rng.permutation(len(windows))
            for a in range(0, len(order), BATCH):
                at = order[a:a + BATCH]
                weight = share[at]
                rows, hidden, wrong, true = self._odds(windows[at])
                wrong *= (weight / (wrong @ _ONES))[:, :, None]
                wrong.ravel()[true] -= np.tile(weight, DIGITS)
                slopes = np.empty((*rows.shape, HIDDEN), np.float32)
                inner = np.matmul(wrong, out, out=slopes[:DIGITS])
                inner *= 1 - hidden * hidden
                slopes[DIGITS:] = inner.sum(axis=0)
                met, slot = _numbered(rows.ravel(), place)
                total = np.zeros((len(met) + len(self.weights) - ROWS, HIDDEN), np.float32)
                np.add.at(total.view(np.complex64).ravel(), halves.take(slot, axis=0).ravel(),
                          slopes.view(np.complex64).ravel())  # two numbers at a time
                total[len(met):] = (hidden.transpose(0, 2, 1) @ wrong).transpose(0, 2, 1).reshape(-1, HIDDEN)
                used[met] += np.bincount(slot, np.tile(weight, len(rows)))
                used[ROWS:] += weight.sum()
                met = np.append(met, np.arange(ROWS, len(self.weights)))
                square = squares[met] + np.einsum("ij,ij->i", total, total) / HIDDEN
                squares[met] = square
                total *= np.repeat(-rate / (np.sqrt(square) + 1e-7), HIDDEN).reshape(-1, HIDDEN)
                total += self.weights.take(met, axis=0)
                whole_rows[met] = total.view(whole_rows.dtype).ravel()
        return used * np.float32(counts.mean())


def in_round(codes: np.ndarray, number: int, rounds: int) -> np.ndarray:
    """Which windows round ``number`` learns: each belongs to one round, however many there are."""
    return mix(codes) % np.uint64(rounds) == number


def _packed_parts(codes: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Windows and their counts as one row for each part of the window table, which a window's hash decides."""
    part = (mix(codes) >> np.uint64(64 - PART_BITS)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange((1 << PART_BITS) + 1))
    used = np.flatnonzero(np.diff(cuts))
    ends = pa.py_buffer((np.append(cuts[used], len(codes)) * 8).astype(np.int32))
    columns = [pa.Array.from_buffers(pa.binary(), len(used), [None, ends, pa.py_buffer(x[order])]) for x in (codes, n.astype(np.int64))]
    rows = pa.record_batch({"part": pa.array(used, pa.int32()), "codes": columns[0], "counts": columns[1]})
    yield from (rows.slice(a, ROWS_AT_ONCE) for a in range(0, len(rows), ROWS_AT_ONCE))


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows and counts of each row."""
    for batch in batches:
        for codes, n in zip(batch.column("codes"), batch.column("counts"), strict=True):
            yield np.frombuffer(codes.as_buffer(), np.uint64), np.frombuffer(n.as_buffer(), np.int64)


def window_table(docs: DataFrame) -> DataFrame:
    """Every token window in the texts once, with its count: ``part``, and packed ``codes`` and ``counts``.

    Tasks count their own windows and send each part's as one row; a part's rows then meet in one task,
    which adds them up a part at a time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for codes, _, _ in text_windows(batch.column("text")):
                parts.append(codes)
                size += len(codes)
                if size >= FLUSH:
                    yield from _packed_parts(*np.unique(np.concatenate(parts), return_counts=True))
                    parts, size = [], 0
        if size:
            yield from _packed_parts(*np.unique(np.concatenate(parts), return_counts=True))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
        for _, same in groupby(rows, lambda row: row.column("part")[0].as_py()):
            codes, n = (np.concatenate(x) for x in zip(*_unpacked(same), strict=True))
            order = np.argsort(codes)
            codes = codes[order]
            first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            yield from _packed_parts(codes[first], np.add.reduceat(n[order], first))

    columns = "part int, codes binary, counts binary"
    return docs.select("text").mapInArrow(count, columns).repartition("part").sortWithinPartitions("part").mapInArrow(add, columns)


def count_windows(docs: DataFrame) -> DataFrame:
    """``code`` and ``n`` of every token window in the texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, n in _unpacked(batches):
            yield pa.record_batch({"code": pa.array(codes.view(np.int64)), "n": pa.array(n)})

    return window_table(docs).mapInArrow(rows, "code long, n long")


def _averaged(changes: DataFrame, weights: np.ndarray) -> np.ndarray:
    """``weights`` with each row that learners used moved by their mean change, weighted by use."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for s, rows, change in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                total = sums.setdefault(s, np.zeros((SLICE, HIDDEN + 1)))
                total[np.frombuffer(rows, "<u2")] += np.frombuffer(change, "<f4").reshape(-1, HIDDEN + 1)
        for s, total in sums.items():
            mean = total[:, 1:] / np.maximum(total[:, :1], 1e-30)
            yield pa.record_batch({"slice": pa.array([s], pa.int32()), "change": pa.array([mean.astype("<f4").tobytes()], pa.binary())})

    weights = weights.copy()
    for row in stored(changes.repartition("slice").mapInArrow(add, "slice int, change binary")).toLocalIterator():
        part = weights[row.slice * SLICE:(row.slice + 1) * SLICE]
        part += np.frombuffer(row.change, "<f4").reshape(-1, HIDDEN)[:len(part)]
    return weights


def train_window_network(docs: DataFrame, rounds: int = ROUNDS) -> WindowNetwork:
    """Average of learners that each train on their share of all windows.

    Each task that reads the window table is a learner, so their number follows its size.  A
    round takes one part of each share, and all rounds together every window.
    """
    windows = stored(window_table(docs))
    network = WindowNetwork()
    for number in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(network.weights)

        def learn(batches: Iterator[pa.RecordBatch], start=shared, number=number) -> Iterator[pa.RecordBatch]:
            parts = [(codes[now], n[now]) for codes, n in _unpacked(batches) if (now := in_round(codes, number, rounds)).any()]
            if not parts:
                return
            codes, n = (np.concatenate(x) for x in zip(*parts, strict=True))
            del parts
            own = WindowNetwork(start.value)
            used = own.train(codes, n, 0.1 / (1 + number), seed=number)
            for a in range(0, len(used), SLICE):
                rows = np.flatnonzero(used[a:a + SLICE])
                weight = used[a + rows, None]
                change = np.hstack([weight, weight * (own.weights[a + rows] - start.value[a + rows])])
                yield pa.record_batch({"slice": pa.array([a // SLICE], pa.int32()), "rows": pa.array([rows.astype("<u2").tobytes()], pa.binary()),
                                       "change": pa.array([change.astype("<f4").tobytes()], pa.binary())})

        network = WindowNetwork(_averaged(windows.mapInArrow(learn, "slice int, rows binary, change binary"), network.weights))
    return network


def score_texts(docs: DataFrame, network: WindowNetwork) -> DataFrame:
    """``doc_id``, ``n_symbols`` (characters), ``n_tokens``, ``log_prob`` (sum over tokens) and ``mean_log_prob``."""
    shared = docs.sparkSession.sparkContext.broadcast(network.weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(shared.value)
        for batch in batches:
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for codes, sizes, lengths in text_windows(batch.column("text")):
                up_to = np.append(0.0, np.cumsum(network.log_probability(codes), dtype=np.float64))
                ends = np.cumsum(sizes)
                found.append((lengths, sizes, up_to[ends] - up_to[ends - sizes]))
            lengths, sizes, sums = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_symbols": pa.array(lengths),
                                   "n_tokens": pa.array(sizes), "log_prob": pa.array(sums)})

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, n_symbols long, n_tokens long, log_prob double")
    return scored.withColumn("mean_log_prob", F.when(F.col("n_tokens") > 0, F.col("log_prob") / F.col("n_tokens")))


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return score_texts(docs, train_window_network(docs))

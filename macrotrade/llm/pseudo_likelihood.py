"""Masked pseudo-likelihood: how well a text's tokens follow from both of their sides.

A small network predicts every token from the two tokens before and the two after it. The
sum of the logarithms of these conditional probabilities scores a text; its mean per token
compares texts of any length. Tokens are words in lower case, single digits and signs, and
single characters of scripts that put no spaces between words. The most frequent tokens of
the corpus have ids of their own; the others share ids by their hash.

Every window of five tokens of every text is trained on. Each partition of the corpus
trains a copy of the network on its texts; the copies are averaged after every round, and
each round takes texts that no other takes. A small corpus is gone through repeatedly.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotrade.llm.corpus import written
from macrotrade.session import ship_package

# Thai to Khmer, kana, and Chinese characters stand alone, as does all that is no letter.
TOKEN = re.compile(r"[^\W\d_\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
                   r"\uf900-\ufaff\U00020000-\U0003ffff]+|\S")
# An id is that of a group and of a place in it; 0 is the edge of a text.
GROUPS = 32
PLACES = 128
IDS = GROUPS * PLACES
OWN_IDS = IDS // 2
EDGE = bytes(4)
HIDDEN = 16
BATCH = 16_384
RATE = 0.1
# The hundredths of the texts that each round takes: few until the copies have common ground.
ROUNDS = ((0, 5), (5, 25), (25, 100))
LEAST_WINDOWS = 2_000_000
PIECE_CHARS = 4_000_000
MOST_REMEMBERED = 500_000
PARTS = 16
# Copies of the network are averaged in so many groups first, then all together.
COPY_GROUPS = 256
AVERAGED = "copy int, part int, rows binary"


def pieces(texts: list[str | None]) -> Iterator[list[str | None]]:
    rows, size = [], 0
    for text in texts:
        rows.append(text)
        size += len(text or "")
        if size > PIECE_CHARS:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


class TokenIds(dict):
    """The ids of each stretch between white space, as bytes, remembered as they are first met."""

    def __init__(self, own: list[str]):
        super().__init__()
        self.own = {token: i for i, token in enumerate(own, 1)}

    def id_of(self, token: str) -> int:
        return self.own.get(token) or OWN_IDS + zlib.crc32(token.encode("utf-8", "replace")) % (IDS - OWN_IDS)

    def __missing__(self, stretch: str) -> bytes:
        found = array("H", map(self.id_of, TOKEN.findall(stretch))).tobytes()
        if len(self) >= MOST_REMEMBERED:
            self.clear()
        self[stretch] = found
        return found

    def __reduce__(self):
        return TokenIds, (list(self.own),)

    def windows(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The four ids around every token of some texts, the tokens' ids, and each text's size."""
        found = [b"".join(map(self.__getitem__, (t or "").lower().split())) for t in texts]
        a = np.frombuffer(EDGE + EDGE.join(found) + EDGE, np.uint16)
        at = np.flatnonzero(a)
        return a[at[:, None] + np.array([-2, -1, 1, 2])], a[at], np.array([len(ids) // 2 for ids in found], np.int64)


def _odds(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the probabilities of each row are proportional to, and its sum."""
    odds = np.exp(np.clip(scores, -60, 60, out=scores), out=scores)
    return odds, odds @ np.ones(odds.shape[1], np.float32)


def _errors(scores: np.ndarray, answers: np.ndarray) -> np.ndarray:
    """The probabilities less one for each row's answer."""
    odds, total = _odds(scores)
    odds *= (1 / total)[:, None]
    odds[np.arange(len(answers)), answers] -= 1
    return odds


def _chances(scores: np.ndarray, answers: np.ndarray) -> np.ndarray:
    """The probability of each row's answer."""
    odds, total = _odds(scores)
    return odds[np.arange(len(answers)), answers] / total


class WindowNetwork:
    """One hidden layer over the tokens around the masked one; predicts its group, then its place.

    All weights are rows of one matrix: of the tokens as context, of the tokens as answers,
    of the groups, of the four positions, and the bias. ``steepness`` sums each row's squared
    slopes and ``seen`` counts the windows that had a say in it.
    """

    def __init__(self, ids: TokenIds, rows: np.ndarray, steepness: np.ndarray):
        self.ids, self.rows, self.steepness = ids, rows, steepness
        self.seen = np.zeros(len(rows), np.float32)

    @classmethod
    def fresh(cls, own: list[str], seed: int = 1) -> WindowNetwork:
        rows = np.random.default_rng(seed).normal(0, 0.1, (2 * IDS + GROUPS + 5, HIDDEN)).astype(np.float32)
        rows[IDS:2 * IDS + GROUPS] *= 0.1
        rows[-5:-1] += 1
        return cls(TokenIds(own), rows, np.zeros(len(rows), np.float32))

    def hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The context's rows and the hidden layer, whose first unit is always one."""
        context = self.rows.take(around, axis=0)
        hidden = np.tanh(np.einsum("bkh,kh->bh", context, self.rows[-5:-1]) + self.rows[-1])
        hidden[:, 0] = 1
        return context, hidden

    @staticmethod
    def by_group(answers: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[int, int, int]]]:
        """An order of the answers by group, and each group with its bounds in that order."""
        order = np.argsort(answers, kind="stable")
        bounds = np.searchsorted(answers[order], np.arange(GROUPS + 1) * PLACES)
        return order, ((g, bounds[g], bounds[g + 1]) for g in np.flatnonzero(np.diff(bounds)))

    def log_probabilities(self, around: np.ndarray, answers: np.ndarray) -> np.ndarray:
        out = np.empty(len(answers))
        for i in range(0, len(answers), BATCH):
            order, groups = self.by_group(answers[i:i + BATCH])
            answer = answers[i:i + BATCH][order].astype(np.int64)
            _, hidden = self.hidden(around[i:i + BATCH][order])
            logs = np.log(_chances(hidden @ self.rows[2 * IDS:2 * IDS + GROUPS].T, answer // PLACES))
            for g, a, b in groups:
                places = self.rows[IDS + g * PLACES:IDS + (g + 1) * PLACES]
                logs[a:b] += np.log(_chances(hidden[a:b] @ places.T, answer[a:b] % PLACES))
            out[i + order] = logs
        return out

    def move(self, at: slice | np.ndarray, slopes: np.ndarray, seen: np.ndarray | int) -> None:
        self.steepness[at] += np.einsum("rh,rh->r", slopes, slopes) / HIDDEN
        self.rows[at] -= RATE * slopes / np.sqrt(self.steepness[at] + 1e-8)[:, None]
        self.seen[at] += seen

    def step(self, around: np.ndarray, answers: np.ndarray) -> None:
        """One step of Adagrad over some windows."""
        order, groups = self.by_group(answers)
        around, answer = around[order], answers[order].astype(np.int64)
        context, hidden = self.hidden(around)
        top = slice(2 * IDS, 2 * IDS + GROUPS)
        wrong = _errors(hidden @ self.rows[top].T, answer // PLACES)
        back = wrong @ self.rows[top]
        self.move(top, wrong.T @ hidden, len(answer))
        for g, a, b in groups:
            places = slice(IDS + g * PLACES, IDS + (g + 1) * PLACES)
            wrong = _errors(hidden[a:b] @ self.rows[places].T, answer[a:b] % PLACES)
            back[a:b] += wrong @ self.rows[places]
            self.move(places, wrong.T @ hidden[a:b], b - a)
        back *= 1 - hidden ** 2
        slopes = (back[:, None] * self.rows[-5:-1]).reshape(-1, HIDDEN)
        self.move(slice(len(self.rows) - 5, len(self.rows)),
                  np.vstack([np.einsum("bh,bkh->kh", back, context), back.sum(axis=0)]), len(answer))
        cells = around.reshape(-1, 1) * np.int64(HIDDEN) + np.arange(HIDDEN)
        summed = np.bincount(cells.ravel(), slopes.ravel(), IDS * HIDDEN).reshape(IDS, HIDDEN)
        self.move(slice(0, IDS), summed.astype(np.float32), np.bincount(around.ravel(), minlength=IDS))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    stretches: Counter[str] = Counter()

    def counted() -> pd.DataFrame:
        counts: Counter[str] = Counter()
        for stretch, times in stretches.items():
            for token in TOKEN.findall(stretch):
                counts[token] += times
        stretches.clear()
        return pd.DataFrame(counts.items(), columns=["token", "times"])

    for batch in batches:
        for text in batch["text"]:
            stretches.update((text or "").lower().split())
            if len(stretches) > MOST_REMEMBERED:
                yield counted()
    yield counted()


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each token occurs in all texts: (``token``, ``times``)."""
    ship_package(docs.sparkSession)
    return (docs.select(F.col(text).alias("text")).mapInPandas(_count, "token string, times long")
            .groupBy("token").agg(F.sum("times").alias("times")))


def _fit(shared, repeats: int):
    """Train a copy of the shared network on a partition; returns its rows in parts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start, draw = shared.value, np.random.default_rng(1)
        copy = WindowNetwork(start.ids, start.rows.copy(), start.steepness.copy())
        for batch in batches:
            for texts in pieces(batch["text"].tolist()):
                around, answers, _ = copy.ids.windows(texts)
                for _ in range(repeats):
                    order = draw.permutation(len(answers))
                    for i in range(0, len(order), BATCH):
                        copy.step(around[order[i:i + BATCH]], answers[order[i:i + BATCH]])
        if copy.seen.any():
            whole = np.column_stack([copy.rows, copy.steepness, copy.seen])
            yield pd.DataFrame({"copy": TaskContext.get().partitionId(), "part": range(PARTS), "rows": [x.tobytes() for x in np.array_split(whole, PARTS)]})
    return run


def _average(copies: pd.DataFrame) -> pd.DataFrame:
    """The mean of each row over the copies, by the windows that had a say in it."""
    total = 0
    for data in copies["rows"]:
        rows = np.frombuffer(data, np.float32).reshape(-1, HIDDEN + 2).astype(np.float64)
        total = total + np.column_stack([rows[:, :-1] * rows[:, -1:], rows[:, -1]])
    total[:, :-1] /= np.maximum(total[:, -1:], 1)
    return copies[["copy", "part"]].iloc[:1].assign(rows=[total.astype(np.float32).tobytes()])


def average(copies: DataFrame) -> DataFrame:
    """One copy of the network from all, each in parts; no task holds more than a share of them."""
    for groups in (COPY_GROUPS, 1):
        copies = (copies.withColumn("copy", F.col("copy") % groups)
                  .groupBy("copy", "part").applyInPandas(_average, AVERAGED))
    return copies


def train(docs: DataFrame, text: str = "text") -> WindowNetwork:
    """A network trained on all windows of all texts; untrained if there are none."""
    counts = written(count_tokens(docs, text), "tokens")
    total = counts.agg(F.sum("times")).first()[0] or 0
    own = [r.token for r in counts.orderBy(F.desc("times"), "token").limit(OWN_IDS - 1).collect()]
    network = WindowNetwork.fresh(own)
    repeats = -(-LEAST_WINDOWS // max(total, 1)) if total else 1
    texts = docs.select(F.col(text).alias("text"))
    share = F.pmod(F.xxhash64("text"), F.lit(100))
    for first, end in ROUNDS:
        shared = docs.sparkSession.sparkContext.broadcast(network)
        parts = average(texts.filter((share >= first) & (share < end))
                        .mapInPandas(_fit(shared, repeats), AVERAGED)).collect()
        if parts:
            data = b"".join(r["rows"] for r in sorted(parts, key=lambda r: r["part"]))
            whole = np.frombuffer(data, np.float32).reshape(-1, HIDDEN + 2)
            # Rows that no window had a say in stay as they were.
            whole = np.where(whole[:, -1:] > 0, whole[:, :-1], np.column_stack([network.rows, network.steepness]))
            network = WindowNetwork(network.ids, whole[:, :-1].copy(), whole[:, -1].copy())
    return network


def score(docs: DataFrame, network: WindowNetwork, text: str = "text") -> Column:
    """Struct (``n_tokens``, ``log_likelihood``) of a text of ``docs``; zeros for null or empty."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("n_tokens long, log_likelihood double")
    def rate(texts: pd.Series) -> pd.DataFrame:
        sizes, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
        for rows in pieces(texts.tolist()):
            around, answers, size = shared.value.ids.windows(rows)
            upto = np.append(0, np.cumsum(shared.value.log_probabilities(around, answers)))
            ends = np.cumsum(size)
            sums.append(upto[ends] - upto[ends - size])
            sizes.append(size)
        return pd.DataFrame({"n_tokens": np.concatenate(sizes), "log_likelihood": np.concatenate(sums)})

    return rate(F.col(text))

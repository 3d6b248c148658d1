"""Toxicity scores from a convolutional text classifier in numpy.

A word's embedding is the sum of hashed embeddings of the word and of its beginnings, so unseen
forms of a known stem count. Filters of several widths slide over a text, and each passes
on its largest response. The network learns on a bounded sample; its scores are then calibrated, and each
language gets a threshold, on all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.text import grouped, span_hashes, word_edges
from lapsewise.session import stage

SAMPLE = 3000  # texts of each class, at most on average, that the network learns from
BEGINNINGS = (4, 5, 6)  # bytes
WIDTHS, FILTERS, SIZE = (1, 2, 3), 4, 8
SLOTS = 1 << 18
EPOCHS, RATE = 6, 0.05
LANGUAGES = 200  # languages with a threshold of their own: those with most labelled rows
LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def word_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, one row of 32-bit hashes per word: of the word and of its beginnings."""
    for data, offsets in grouped(texts):
        starts, ends, first = word_edges(data, offsets, LETTERS)
        spans = span_hashes(data, starts, ends, *(np.minimum(starts + n, ends) for n in BEGINNINGS))
        # A beginning and a whole word that read alike are different features.
        rows = (np.stack([h ^ np.uint64(i << 40) for i, h in enumerate(spans)], 1) >> np.uint64(32)).astype(np.uint32)
        yield from (rows[a:b] for a, b in zip(first[:-1], first[1:]))


@dataclass
class TextNetwork:
    keys: np.ndarray  # the feature in each slot
    embeddings: np.ndarray  # by slot; the last row is zero, for features that were not learned
    filters: list[np.ndarray]
    shifts: list[np.ndarray]
    weights: np.ndarray
    bias: float = 0.0
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5

    @classmethod
    def start(cls, texts: list[np.ndarray], labels: np.ndarray) -> TextNetwork:
        """Untrained, with features that at least three texts hold; their log-odds are the first dimension."""
        random = np.random.default_rng(11)
        held = [np.unique(t) for t in texts]
        known, place = np.unique(np.concatenate([*held, np.zeros(0, np.uint32)]), return_inverse=True)
        positive = np.repeat(labels, [len(h) for h in held])
        one, both = np.bincount(place, positive, len(known)), np.bincount(place, minlength=len(known))
        odds = np.log((one + 0.5) / (labels.sum() + 1)) - np.log((both - one + 0.5) / (len(labels) - labels.sum() + 1))
        order = np.argsort(both, kind="stable")
        order = order[both[order] >= 3]  # where two share a slot, the more frequent one stays
        slots = known[order] % SLOTS
        keys, embeddings = np.zeros(SLOTS + 1, np.uint32), np.zeros((SLOTS + 1, SIZE), np.float32)
        keys[slots] = known[order]
        used = np.flatnonzero(keys)
        embeddings[used] = random.normal(0, 0.05, (len(used), SIZE))
        embeddings[slots, 0] = odds[order] / 4
        filters = [random.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in filters:
            f[:, 0] += 0.5 / len(f)
        return cls(keys, embeddings, filters, [np.full(FILTERS, -0.5, np.float32) for _ in WIDTHS],
                   np.full(FILTERS * len(WIDTHS), 0.3, np.float32), -1.0)

    def slots(self, features: np.ndarray) -> np.ndarray:
        slots = features % np.uint32(SLOTS)
        return np.where(self.keys[slots] == features, slots, np.uint32(SLOTS))

    def respond(self, slots: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Largest response of each filter, where it is, and the padded words."""
        words = np.zeros((len(slots) + max(WIDTHS), SIZE), np.float32)
        for column in slots.T:
            words[:len(slots)] += self.embeddings[column]
        most, places = [], []
        for filters, shift in zip(self.filters, self.shifts):
            n = len(words) - len(filters) + 1
            responses = sum(words[j:n + j] @ f for j, f in enumerate(filters)) + shift
            places.append(responses.argmax(0))
            most.append(responses[places[-1], np.arange(FILTERS)])
        return np.maximum(np.concatenate(most), 0), places, words

    def learn(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """Fit by stochastic gradient descent; each text comes as its words' slots."""
        random = np.random.default_rng(12)
        for epoch in range(EPOCHS):
            rate = RATE * (1 - epoch / EPOCHS)
            for i in random.permutation(len(texts)):
                most, places, words = self.respond(texts[i])
                error = 1 / (1 + np.exp(-np.clip(most @ self.weights + self.bias, -30, 30))) - labels[i]
                back = np.where(most > 0, error * self.weights, 0)
                self.weights -= rate * error * most
                self.bias -= rate * error
                for k, (filters, shift, at) in enumerate(zip(self.filters, self.shifts, places)):
                    own = back[k * FILTERS:(k + 1) * FILTERS]
                    if not own.any():
                        continue
                    shift -= rate * own
                    for j in range(len(filters)):
                        step = rate * own[:, None] * filters[j].T
                        filters[j] -= rate * (own[:, None] * words[at + j]).T
                        there = at + j < len(texts[i])
                        for column in texts[i][(at + j)[there]].T:
                            np.subtract.at(self.embeddings, column, step[there])
                self.embeddings[SLOTS] = 0

    def logits(self, texts: pa.Array) -> np.ndarray:
        return np.array([self.respond(self.slots(t))[0] @ self.weights + self.bias for t in word_features(texts)], np.float64)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * self.logits(texts) + self.scale[1], -500, 500)))


def fit_scale(logits: np.ndarray, positive: np.ndarray, negative: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn logits into log-odds of the label, from counts by logit (Platt scaling)."""
    total = positive + negative
    goal = np.where(total > 0, (positive + 0.01) / (total + 0.02), 0.5)
    x, theta = np.stack([logits, np.ones_like(logits)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        curve = (x * (total * p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-2
        theta += np.clip(np.linalg.solve(curve, x.T @ (total * (goal - p)) - 1e-2 * (theta - [1, 0])), -1, 1)
    return max(float(theta[0]), 1e-3), float(theta[1])


def best_threshold(scores: np.ndarray, positive: np.ndarray, negative: np.ndarray) -> float:
    """The score from which on calling texts toxic gives the best F1, in the middle of the gap below it."""
    order = np.argsort(-scores)
    hits, wrong = np.cumsum(positive[order]), np.cumsum(negative[order])
    best = int(np.argmax(2 * hits / np.maximum(hits + wrong + positive.sum(), 1)))
    lower = scores[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((scores[order[best]] + lower) / 2)


def train_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> TextNetwork:
    """Learn from ``documents`` (``doc_id, text, lang``) and ``labels`` (``doc_id, toxic``: 0 or 1; other rows teach nothing).

    The network sees about ``sample`` texts of each class, chosen by a hash of ``doc_id``; the
    calibration and the thresholds by language come from all labelled documents. Without rows of both
    classes all scores are near the share of toxic rows. No text is shuffled: labels go to the
    texts for the sample, and scores go to the labels for the calibration.
    """
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang")
    sizes = dict(map(tuple, labels.groupBy("toxic").count().collect()))
    draw = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000))
    chosen = [(F.col("toxic") == k) & (draw < int(1_000_000 * min(1, sample / n))) for k, n in sizes.items()] or [F.lit(False)]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.tobytes() for x in word_features(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary()), batch.column(2)], names=["doc_id", "features", "toxic"])

    rows = (documents.join(F.broadcast(labels.where(chosen[0] | chosen[-1])), "doc_id").select("doc_id", "text", "toxic")
            .mapInArrow(features, "doc_id long, features binary, toxic int").orderBy(F.xxhash64("doc_id"), "features").toArrow())
    texts = [np.frombuffer(x.as_buffer(), np.uint32).reshape(-1, 1 + len(BEGINNINGS)) for x in rows["features"]]
    answers = rows["toxic"].to_numpy().astype(np.float64)
    network = TextNetwork.start(texts, answers)
    texts = [network.slots(t) for t in texts]
    del rows  # the driver holds the sample once
    network.learn(texts, answers)

    sent = documents.sparkSession.sparkContext.broadcast(network)

    def logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.round(np.clip(sent.value.logits(batch.column(1)), -50, 50) * 10).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(steps), batch.column(2)], names=["doc_id", "step", "lang"])

    counts = stage(documents.mapInArrow(logits, "doc_id long, step int, lang string").join(labels, "doc_id")
                   .groupBy("lang", "step").agg(F.sum("toxic").alias("yes"), F.sum(1 - F.col("toxic")).alias("no")), "score-counts")
    by_language = (counts.groupBy("lang").agg(F.collect_list(F.struct("step", "yes", "no")).alias("steps"), F.sum(F.col("yes") + F.col("no")).alias("n")))
    total = np.array(counts.groupBy("step").agg(F.sum("yes"), F.sum("no")).orderBy("step").collect(), np.float64).reshape(-1, 3)
    if len(total):
        network.scale = fit_scale(total[:, 0] / 10, total[:, 1], total[:, 2])
        scores = lambda steps: 1 / (1 + np.exp(-np.clip(network.scale[0] * steps / 10 + network.scale[1], -500, 500)))
        network.threshold = best_threshold(scores(total[:, 0]), total[:, 1], total[:, 2])
        for row in by_language.where("lang IS NOT NULL").orderBy(F.desc("n"), "lang").limit(LANGUAGES).collect():
            own = np.array(row["steps"], np.float64)
            if own[:, 1].sum() >= 20:
                network.thresholds[row["lang"]] = best_threshold(scores(own[:, 0]), own[:, 1], own[:, 2])
    return network


def score_toxicity(documents: DataFrame, network: TextNetwork) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row; null and empty texts get the score of a text without known words.

    Only ``text`` is looked at. A column that has the new name is replaced.
    """
    documents = documents.drop("toxicity")
    schema = documents.withColumn("toxicity", F.lit(0.0)).schema
    sent = documents.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = sent.value.scores(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=schema.names)

    return documents.mapInArrow(run, schema)


def is_toxic(network: TextNetwork):
    """Whether ``toxicity`` reaches the threshold of ``lang``; languages without one share the general threshold."""
    limit = F.lit(network.threshold)
    if network.thresholds:
        by_language = F.create_map(*(F.lit(x) for pair in network.thresholds.items() for x in pair))
        limit = F.coalesce(F.try_element_at(by_language, F.coalesce("lang", F.lit(""))), limit)
    return F.col("toxicity") >= limit

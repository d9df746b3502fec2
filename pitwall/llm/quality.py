"""A quality classifier trained on weak labels.

A good document is well written and civil.  On each of the two questions several
heuristic labellers vote yes (1), no (0) or nothing (-1) on every document;
people have reviewed some of them.  Expectation-maximisation over the counts of
vote patterns estimates how often each labeller is right, and from that the chance
that the answer is yes; a review settles it, but for a small doubt.  The
product of both chances is the training label of a linear scorer over hashed word
features, which then judges all documents by their text.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pitwall.llm.tables import stored

#: The scorer is fitted on at most this many documents, those with the smallest hash of their id.
TRAINING_DOCUMENTS = 20_000
FEATURES = 1 << 18
MIN_DEVIATIONS = 4
#: How often a review may be wrong.
REVIEW_DOUBT = 0.02
#: Documents whose chance of being good is below this are rejected.
MIN_QUALITY = 0.75
STEPS = 1500
BATCH = 512
RATE = 0.1

#: Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = frozenset(
    "the of and to a in is it that for on with as are be this by from or an at "
    "le la les de des du et un une en que qui dans pour par sur est au "
    "der die das und ist von mit den zu ein eine auf im nicht für dem "
    "el los las y del una por con para se no es lo su al".split())
#: English insults that mark a text as abusive.
INSULTS = frozenset("idiot stupid moron loser pathetic scum worthless trash clown disgusting".split())
WORD = re.compile(r"[^\W\d_]+")
#: The heuristic labellers; the first five say whether a text is well written, the last whether it is civil.
LABELLERS = ("repetition", "variety", "shouting", "symbols", "function_words", "insults")
WRITING = 5


def text_traits(text: str) -> tuple[list[int], list[str]]:
    """The votes of all labellers but the reviews, in the order above, and the distinct lower-case words.

    A text without words gets a bad vote from the function-word labeller.
    """
    tokens = text.split()
    found = WORD.findall(text)
    words = [w.lower() for w in found]
    n = max(1, len(tokens))
    distinct = set(words)
    repeated = sum(map(str.__eq__, tokens, tokens[1:])) / n
    shouted = sum(map(str.isupper, found)) / max(1, len(found))
    marked = sum(not t[-1].isalnum() and (t[-1] not in ".,;:?)'\"" or len(t) == 1) for t in tokens) / n
    common = sum(map(FUNCTION_WORDS.__contains__, words)) / n
    vote = lambda bad, good: 0 if bad else 1 if good else -1
    votes = [vote(repeated > 0.1, repeated < 0.02), vote(len(words) > 60 and len(distinct) < 0.25 * len(words), False),
             vote(shouted > 0.2, shouted < 0.05), vote(marked > 0.1, marked < 0.02),
             vote(common < 0.08, common > 0.2), vote(not INSULTS.isdisjoint(distinct), False)]
    return votes, [*distinct, *(f"#{name}={v}" for name, v in zip(LABELLERS, votes) if v >= 0)]


def hashed(word: str) -> tuple[int, ...]:
    """Feature numbers of a word and of its first four and five letters."""
    return tuple({zlib.crc32(t.encode()) % FEATURES for t in (word, f"^{word[:4]}", f"^{word[:5]}")})


@dataclass
class WeakModel:
    """How good the labellers are: chance of each vote given a bad and a good document."""
    prior: float
    votes: np.ndarray  # labeller, class, vote + 1

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        logs = np.log([1 - self.prior, self.prior]) + sum(
            np.log(self.votes[k][:, patterns[:, k] + 1]).T for k in range(patterns.shape[1]))
        return 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -700, 700)))


def with_reviews(good: np.ndarray, reviews: np.ndarray) -> np.ndarray:
    return np.where(reviews < 0, good, np.where(reviews == 1, 1 - REVIEW_DOUBT, REVIEW_DOUBT))


def estimate_labellers(patterns: np.ndarray, reviews: np.ndarray, counts: np.ndarray, rounds: int = 200) -> WeakModel:
    """Expectation-maximisation from the start that most votes are right.  ``reviews`` are answers or -1."""
    good = with_reviews(np.where((patterns == 0).any(1), 0.1, 0.9), reviews)
    for _ in range(rounds):
        weights = np.stack([(1 - good) * counts, good * counts])
        votes = np.stack([np.stack([((patterns[:, k] + 1 == v) * weights).sum(1) + 0.5 for v in range(3)], 1)
                          for k in range(patterns.shape[1])])
        model = WeakModel(float((weights[1].sum() + 1) / (counts.sum() + 2)), votes / votes.sum(2, keepdims=True))
        last, good = good, with_reviews(model.posterior(patterns), reviews)
        if np.abs(good - last).max() < 1e-6:
            break
    return model


def fit_scorer(features: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Logistic regression by AdaGrad; the last weight is the bias.

    Only features whose documents have labels far from the mean get a weight, so
    that the thousands of neutral words of a long text don't add up to noise.
    """
    mean, documents, sums = labels.mean(), np.zeros(FEATURES), np.zeros(FEATURES)
    for own, label in zip(features, labels):
        own = np.unique(own)
        documents[own] += 1
        sums[own] += label - mean
    telling = np.abs(sums) > MIN_DEVIATIONS * np.sqrt(np.maximum(documents, 1) * mean * (1 - mean) + 1e-9)
    features = [f[telling[f]] for f in features]
    weights, seen = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-3)
    chance = np.random.default_rng(0)
    for _ in range(STEPS):
        rows = chance.integers(len(features), size=BATCH)
        own = [np.append(features[r], FEATURES) for r in rows]
        ids, sizes = np.concatenate(own), np.array([len(f) for f in own])
        scores = np.add.reduceat(weights[ids], np.cumsum(sizes) - sizes)
        error = 1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels[rows]
        slope = np.bincount(ids, np.repeat(error, sizes), FEATURES + 1) / len(rows) + 1e-5 * weights
        seen += slope ** 2
        weights -= RATE * slope / np.sqrt(seen)
    return weights


class WordWeights(dict):
    """The summed weights of a word's features, remembered for words seen before."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = float(sum(self.weights[i] for i in hashed(word)))
        return value


def train_quality_model(docs: DataFrame, reviews: DataFrame | None = None, id_col: str = "doc_id",
                        text_col: str = "text") -> np.ndarray:
    """Weights of the scorer, learnt from ``docs``.

    ``reviews`` may hold people's answers on some documents: doc_id, quality and
    toxic, each 0, 1 or null.  The accuracies of the labellers come from all
    documents.  The scorer is fitted on ``TRAINING_DOCUMENTS`` of them, reviewed
    ones first.  Rows without id take part in the first step only; an empty table
    gives weights of zero, by which every text has an even chance.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))

    def vote(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(
                [text_traits(t or "")[0] for t in batch.column("text").to_pylist()], pa.list_(pa.int32()))], names=["doc_id", "votes"])

    votes = rows.mapInArrow(vote, "doc_id long, votes array<int>")
    if reviews is None:
        votes = votes.withColumns({"quality": F.lit(-1), "civil": F.lit(-1)})
    else:
        known = reviews.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
            F.min("quality").alias("quality"), (1 - F.max("toxic")).alias("civil"))
        votes = votes.join(known, "doc_id", "left").withColumns({
            c: F.when(F.col(c).isin(0, 1), F.col(c)).otherwise(-1).cast("int") for c in ("quality", "civil")})
    votes = stored(votes, "quality-votes")

    # At most three votes from each of eight labellers: a bounded number of patterns.
    patterns = votes.groupBy("votes", "quality", "civil").count().collect()
    if not patterns:
        return np.zeros(FEATURES + 1)
    parts = (("quality", slice(WRITING)), ("civil", slice(WRITING, None)))
    column = lambda rows, name, part: (np.array([r.votes[part] for r in rows]), np.array([r[name] for r in rows]))
    models = [estimate_labellers(*column(patterns, *p), np.array([r["count"] for r in patterns])) for p in parts]

    chosen = votes.where("doc_id is not null").orderBy(
        F.greatest("quality", "civil") < 0, F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS).collect()
    if not chosen:
        return np.zeros(FEATURES + 1)
    chances = np.ones(len(chosen))
    for model, part in zip(models, parts):
        votes_of, reviews_of = column(chosen, *part)
        chances *= with_reviews(model.posterior(votes_of), reviews_of)
    label_of = dict(zip((r.doc_id for r in chosen), chances))

    def extract(batches):
        for batch in batches:
            own = [np.array([i for w in text_traits(t or "")[1] for i in hashed(w)], np.int32).tobytes()
                   for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own, pa.binary())], names=["doc_id", "features"])

    ids = docs.sparkSession.createDataFrame(pa.table({"doc_id": list(label_of)}))
    training = rows.join(F.broadcast(ids), "doc_id", "left_semi").mapInArrow(extract, "doc_id long, features binary").toArrow()
    return fit_scorer([np.frombuffer(f.as_buffer(), np.int32) for f in training["features"]],
                      np.array([label_of[i] for i in training["doc_id"].to_pylist()]))


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with the chance, from 0 to 1, that each text is good.  A null text counts as empty.

    A column that bears the name of the new one is replaced.
    """
    docs = docs.drop(score_col)
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches):
        weights = WordWeights(model.value)
        for batch in batches:
            sums = np.array([sum(map(weights.__getitem__, text_traits(t or "")[1])) for t in batch.column(text_col).to_pylist()])
            chances = 1 / (1 + np.exp(-np.clip(sums + weights.weights[-1], -700, 700)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chances, pa.float64())], names=[*batch.schema.names, score_col])

    return docs.mapInArrow(score, StructType([*docs.schema, StructField(score_col, DoubleType())]))

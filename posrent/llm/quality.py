"""Text quality: fixed rules and a classifier over hashed word and character n-grams.

The classifier is a logistic regression fitted on labelled texts. Its score is
turned into a probability on labelled texts that the fit did not see, and a text
is kept at a fixed probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posrent.llm.tables import BINARY, BOOLEAN, DOUBLE, LONG, map_texts

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

FEATURE_BITS = 13
# Fit on at most this many labelled texts; the rest of the labels aren't needed for a stable fit.
MAX_LABELLED = 2000
KEEP_PROBABILITY = 0.5

_SYMBOLS = b"#*$%&|<>"
_NOT_IN_WORDS = bytes(range(9, 14)) + b" " + bytes(range(128, 192))  # white space; later bytes of a character
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F], np.uint64)


def rule_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated windows of five words."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, _NOT_IN_WORDS)),
            len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), _repeated_words(words))


def _repeated_words(words: list[bytes]) -> int:
    windows = len(words) - WINDOW + 1
    if windows < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = sum((codes[i:i + windows] ^ (codes[i:i + windows] >> np.uint64(29))) * _FACTORS[i] for i in range(WINDOW))
    order = np.sort(mixed)
    repeated = order[1:][order[1:] == order[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(np.isin(mixed, repeated))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_features(text: bytes) -> np.ndarray:
    """Counts of words, word pairs and character trigrams hashed to a fixed number of slots, dampened, of length 1."""
    size = 1 << FEATURE_BITS
    shift = np.uint32(32 - FEATURE_BITS)
    letters = np.frombuffer(text, np.uint8).astype(np.uint32)
    trigrams = letters[:-2] | letters[1:-1] << np.uint32(8) | letters[2:] << np.uint32(16)
    words = np.fromiter(map(crc32, text.lower().split()), np.uint32)
    pairs = words[:-1] * np.uint32(31) + words[1:]
    codes = np.concatenate([trigrams * np.uint32(2654435761), words * np.uint32(2246822519),
                            pairs * np.uint32(3266489917)])
    counts = np.sqrt(np.bincount(codes >> shift, minlength=size))
    return (counts / max(1.0, np.sqrt(counts @ counts))).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """The calibrated probability of good quality."""
        return _logistic(self.slope * (features @ self.weights + self.bias) + self.offset)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Penalised logistic regression by accelerated gradient steps; the last column of ``x`` is made constant 1."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    scale = x.dtype.type(4 / (np.einsum("ij,ij->i", x, x).max() + 4 * penalty))
    penalty = x.dtype.type(penalty)
    y = y.astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        grad = x.T @ (_logistic(x @ ahead) - y) / len(y) + penalty * ahead
        grad[-1] -= penalty * ahead[-1]
        before, w = w, ahead - scale * grad
        ahead = w + x.dtype.type(step / (step + 3)) * (w - before)
    return w[:-1], float(w[-1])


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel | None:
    """A classifier of good against poor quality from ``labels(doc_id, quality)``.

    Fits on ``max_labelled`` labelled texts, picked evenly by a hash of their
    id; every fifth is left out of the fit and calibrates the probability.
    Labels that are null, or of no text, don't count. Returns None if the
    labels don't show both kinds: there is nothing to learn then.
    """
    marked = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    picked = (marked.groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")

    def start():
        return lambda texts: [[text_features(t).astype(np.float16).tobytes() for t in texts]]

    rows = map_texts(texts, ["doc_id", "quality"], {"features": BINARY}, start).collect()
    if len({r.quality > 0 for r in rows}) < 2:
        return None
    rows.sort(key=lambda r: (crc32(str(r.doc_id).encode()), r.doc_id))
    x = np.array([np.frombuffer(r.features, np.float16) for r in rows]).astype(np.float32)
    y = np.array([r.quality > 0 for r in rows], float)
    held = np.arange(len(rows)) % 5 == 0
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
        held = np.ones(len(rows), bool)
    weights, bias = _fit_logistic(x[~held] if not held.all() else x, y[~held] if not held.all() else y, 1e-4, 300)
    scores = (x[held] @ weights + bias)[:, None]
    # Labels pulled towards the middle keep the calibration finite when the classes separate.
    good = y[held].sum()
    target = np.where(y[held] > 0, (good + 1) / (good + 2), 1 / (len(scores) - good + 2))
    spread = max(1.0, float(np.abs(scores).max()))
    slope, offset = _fit_logistic(scores / spread, target, 0.0, 2000)
    return QualityModel(weights.astype(np.float32), bias, float(slope[0]) / spread, offset)


def score_quality(docs: DataFrame, model: QualityModel | None, keep: list[str],
                  keep_probability: float = KEEP_PROBABILITY, text: str = "text") -> DataFrame:
    """Rule counts, the classifier's probability and the verdict for each whole text.

    Adds to the ``keep`` columns: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under ten words, or
    over a fifth of them in repeated windows), ``probability`` and ``kept``. A
    null or empty text has no words and fails. Without a model the rules alone
    decide and ``probability`` is null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def score(text: bytes | None) -> tuple:
            text = text or b""
            counts = rule_counts(text)
            failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_PERCENT * counts[0]
            good = float(model.probability(text_features(text))) if model else None
            return (*counts, failed, good, not failed and (good is None or good >= keep_probability))

        return lambda texts: list(map(list, zip(*map(score, texts), strict=True)))

    results = {"n_words": LONG, "word_chars": LONG, "n_symbols": LONG, "n_dup_lines": LONG,
               "n_repeat_words": LONG, "base_failed": BOOLEAN, "probability": DOUBLE, "kept": BOOLEAN}
    return map_texts(docs, keep, results, start, text)

"""Quality of documents: a linear support vector machine over naive Bayes n-gram indicators.

N-grams run over the shapes of whitespace-separated tokens (case, ending, whether
the token repeats the one before), which describe how a text is written in any
language, and over its lower-case words, which tell what it says.  An indicator is scaled by its log-count ratio between the classes
(Wang and Manning, 2012), and the hinge-loss model is fitted by dual coordinate
descent (Hsieh et al., 2008).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortseq.llm import words
from cohortseq.llm.labelled import SAMPLE, labelled_sample

#: Words in an n-gram of shapes and in one of words, at most; half of the 2 ** BITS features are for each kind.
ORDER, WORD_ORDER, BITS = 4, 2, 20
_ENDINGS = np.array([0 if b >= 128 or chr(b).isalpha() else 1 if chr(b).isdigit() else 2 if b in b".,;:?'\")" else 3 if b == 33 else 4 for b in range(256)])
_UPPER, _LOWER = (np.array([f(chr(b)) and b < 128 for b in range(256)]) for f in (str.isupper, str.islower))


def indicators(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of the distinct n-grams of each text, sorted."""
    texts = words.Texts(column)
    doc, start, end = texts.runs(words.TOKEN_BYTES)
    if not len(doc):
        return doc, doc
    upper, lower = (np.concatenate([[0], np.cumsum(kind[texts.data])]) for kind in (_UPPER, _LOWER))
    has_upper, has_lower = upper[end] > upper[start], lower[end] > lower[start]
    token = texts.hashes(start, end)
    same = np.concatenate([[False], (token[1:] == token[:-1]) & (doc[1:] == doc[:-1])])
    shape = ((has_upper * 2 + has_lower) * 5 + _ENDINGS[texts.data[end - 1]]) * 2 + same + 1
    plain = words.Texts(pc.utf8_lower(column))
    own, start, end = plain.runs(words.WORD_BYTES)
    found = []
    for kind, (doc, unit, base, order) in enumerate(((doc, shape.astype(np.uint64), 41, ORDER), (own, plain.hashes(start, end), 0x9E3779B97F4A7C15, WORD_ORDER))):
        gram = np.zeros(len(doc), np.uint64)
        for n in range(1, order + 1):
            size = len(doc) - n + 1
            if size <= 0:
                break
            gram = gram[:size] * np.uint64(base) + unit[n - 1 :]
            whole = doc[:size] == doc[n - 1 :]
            feature = words.mix(gram[whole] * np.uint64(8) + np.uint64(n)) >> np.uint64(65 - BITS) | np.uint64(kind << (BITS - 1))
            found.append((doc[:size][whole].astype(np.uint64) << np.uint64(BITS)) | feature)
    keys = np.unique(np.concatenate(found))
    return (keys >> np.uint64(BITS)).astype(np.int64), (keys & np.uint64((1 << BITS) - 1)).astype(np.int64)


def fit(rows: list[np.ndarray], label: np.ndarray, cost: float = 1.0, epochs: int = 10) -> tuple[np.ndarray, float, float]:
    """(weight of each feature, slope, intercept): the score is sigmoid(slope * margin + intercept).

    ``rows`` holds each text's features.  One that fewer than two texts have says nothing
    about others and counts as 0.  A fifth of the rows only calibrates the score.
    With labels of one class, or none, every score is that of the smoothed class share.
    """
    prior = float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1)))
    ratio, seen = np.zeros(1 << BITS), np.zeros(1 << BITS)
    if label.min(initial=1) == label.max(initial=0):
        return ratio, 0.0, prior
    for kind, sign in ((1, 1), (0, -1)):
        count = 1.0 + np.bincount(np.concatenate([r for r, y in zip(rows, label) if y == kind]), minlength=1 << BITS)
        ratio += sign * np.log(count / count.sum())
        seen += count - 1
    ratio[seen < 2] = 0
    draw = np.random.default_rng(0)
    turn = draw.permutation(len(rows))
    held, used = turn[: len(rows) // 5], turn[len(rows) // 5 :]
    values = [(ratio[r] / max(1e-9, np.linalg.norm(ratio[r]))).astype(np.float32) for r in rows]
    weight, alpha, bias = np.zeros(1 << BITS), np.zeros(len(rows)), 0.0
    for _ in range(epochs):
        for i in draw.permutation(used):
            y = 1.0 if label[i] else -1.0
            gradient = y * (weight[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - gradient / 2, 0.0), cost)
            step, alpha[i] = (new - alpha[i]) * y, new
            weight[rows[i]] += step * values[i]
            bias += step
    at = held if len(set(label[held])) > 1 else turn
    margin, target = np.array([weight[rows[i]] @ values[i] + bias for i in at]), label[at].astype(float)
    slope, intercept = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margin + intercept, -30, 30)))
        v = p * (1 - p)
        hessian = np.array([[v @ margin**2 + 1e-2, v @ margin], [v @ margin, v.sum() + 1e-2]])
        step = np.linalg.solve(hessian, [(target - p) @ margin - 1e-2 * slope, (target - p).sum() - 1e-2 * intercept])
        slope, intercept = slope + np.clip(step[0], -2, 2), intercept + np.clip(step[1], -2, 2)
    return np.stack([weight, ratio]), float(slope), float(intercept + slope * bias)


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """``docs`` with ``score``: from 0 to 1, higher where label 1 is likelier.

    The model is fitted in one task on at most ``sample`` labelled documents (see
    ``labelled_sample``); every text is then scored whole, where it lies.  Null and
    empty texts have no n-gram and get the score of the bare intercept.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, label = [], []
        for b in words.slices(batches):
            doc, feature = indicators(b.column("text"))
            rows += np.split(feature.astype(np.int32), np.searchsorted(doc, np.arange(1, b.num_rows)))
            label += b.column("label").to_pylist()
        weight, slope, intercept = fit(rows, np.array(label, int))
        yield pa.record_batch({"weight": [weight.astype(np.float32).tobytes()], "slope": [slope], "intercept": [intercept]})

    fitted = labelled_sample(docs, labels, label, sample).mapInArrow(train, "weight binary, slope double, intercept double").first()
    weight, ratio = np.frombuffer(fitted.weight, np.float32).reshape(-1, 1 << BITS)[[0, -1]] if fitted else np.zeros((2, 1 << BITS), np.float32)
    slope, intercept = (fitted.slope, fitted.intercept) if fitted else (0.0, 0.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in words.slices(batches, "_text"):
            doc, feature = indicators(b.column("_text"))
            total, norm = (np.bincount(doc, x, b.num_rows) for x in ((weight * ratio)[feature], ratio[feature].astype(float) ** 2))
            z = slope * total / np.sqrt(np.maximum(norm, 1e-18)) + intercept
            columns = [b.column(i) for i in range(b.num_columns - 1)]
            yield pa.record_batch([*columns, pa.array(1 / (1 + np.exp(-np.clip(z, -700, 700))))], [*b.schema.names[:-1], "score"])

    return scored(docs, score)


def scored(docs: DataFrame, score) -> DataFrame:
    """``docs`` without an older ``score``, run through ``score``, which replaces the last column ``_text`` by ``score``."""
    docs = docs.drop("score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.withColumn("_text", F.col("text")).mapInArrow(score, f"{schema}, score double")

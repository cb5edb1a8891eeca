"""Language identification with error-correcting output codes.

Every language has a codeword.  For each of its bits a linear classifier on byte
trigrams tells the languages with a 1 from those with a 0; the language whose
codeword loses least, over all bits together, is the prediction.  A few wrong
bits therefore don't change it, and a close second language marks the text as
ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskforge.llm.batches import with_text_columns
from riskforge.llm.words import _LOWER, text_chunks

UNDETERMINED = "und"
FEATURES = 1 << 16
# Predictions less sure than this are marked as ambiguous.
SURE = 0.6
_ASCII_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


@dataclass
class Model:
    """Languages, their codewords (-1 and 1), a weight a feature and bit, and how much each bit counts."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """A codeword of -1 and 1 for each of ``n`` languages, far apart from one another.

    Up to seven languages get every way to part them in two; more get the most
    distant of many random codes.
    """
    if n < 2:
        return np.zeros((n, 0))
    if n <= 7:
        columns = [c for c in product((1, -1), repeat=n) if c[0] == 1 and -1 in c]
        return np.array(columns, dtype=np.float64).reshape(-1, n).T
    bits, rng, best = 10 * int(np.ceil(np.log2(n))), np.random.default_rng(seed), (-1, None)
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], size=(n, bits))
        likeness = code @ code.T - 2 * bits * np.eye(n)
        usable = (np.abs(code.sum(axis=0)) < n).all()
        best = max(best, (usable * (bits - likeness.max()), code), key=lambda x: x[0])
    return best[1]


def _trigrams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature of every three bytes of a text, and where each text's begin."""
    low = _LOWER[data].astype(np.uint32)
    if len(low) < 3:
        return np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
    code = (low[:-2] << 16 | low[1:-1] << 8 | low[2:]) * np.uint32(2654435761) >> np.uint32(16)
    whole = np.ones(len(code), bool)
    inner = starts[1:-1]
    for back in (1, 2):
        at = inner - back
        whole[at[(at >= 0) & (at < len(code))]] = False
    before = np.concatenate([np.zeros(1, np.int64), np.cumsum(whole)])
    return code[whole].astype(np.int64), before[np.minimum(starts, len(code))]


def fit(df: DataFrame, text: str = "text", language: str = "lang") -> Model:
    """Learn from all rows with a language; null texts add nothing.

    What reaches the driver is one count a language and feature.
    """

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for name in batch.column(0).unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch.column(0), name)).column(1)
                total = counts.setdefault(name, np.zeros(FEATURES, np.int64))
                for _, _, data, starts in text_chunks(own):
                    total += np.bincount(_trigrams(data, starts)[0], minlength=FEATURES)
        for name, total in counts.items():
            met = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(met), pa.string()), pa.array(met), pa.array(total[met])], names=["lang", "feature", "n"])

    labelled = df.select(df[language].cast("string").alias("lang"), df[text].cast("string").alias("text")).where("lang is not null")
    counts = labelled.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), FEATURES), 0.1)
    table[np.searchsorted(languages, counts["lang"].to_numpy(dtype=object)) if len(counts) else [], counts["feature"].to_numpy(dtype=np.int64)] += counts["n"].to_numpy(dtype=np.float64)
    share = table / table.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.stack([np.log(share[bit > 0].mean(axis=0) / share[bit < 0].mean(axis=0)) for bit in codes.T], axis=1) if codes.size else np.zeros((FEATURES, 0))
    # A bit counts by how clearly it tells its least clear language.
    trust = np.maximum(1e-3, (codes * (share @ weights)).min(axis=0)) if codes.size else np.zeros(0)
    return Model(languages, codes, weights.astype(np.float32), trust)


def _has_letter(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    letters = np.concatenate([np.zeros(1, np.int64), np.cumsum(_ASCII_LETTER[data])])
    found = letters[starts[1:]] > letters[starts[:-1]]
    for i in np.flatnonzero(~found & (np.diff(starts) > 0)):
        found[i] = any(c.isalpha() for c in data[starts[i] : starts[i + 1]].tobytes().decode("utf-8", "replace"))
    return found


def predict(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if no language was learned.  Only the text decides.  Repeated rows stay;
    columns named as a result are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    fields = T.StructType.fromDDL("lang_pred string, score double, ambiguous boolean")

    def prepare():
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)

        def compute(data, starts):
            features, begins = _trigrams(data, starts)
            sums = np.zeros((len(features) + 1, len(model.trust)))
            np.cumsum(model.weights[features], axis=0, dtype=np.float64, out=sums[1:])
            means = (sums[begins[1:]] - sums[begins[:-1]]) / np.maximum(1, np.diff(begins))[:, None]
            margins = 4 * means / model.trust
            losses = np.stack([np.logaddexp(0, -margins * code) @ (model.trust / model.trust.sum()) for code in model.codes], axis=1) if model.codes.size else np.zeros((len(means), len(model.languages)))
            known = _has_letter(data, starts) & (len(model.languages) > 0)
            chance = np.exp(-4 * (losses - losses.min(axis=1, initial=np.inf, keepdims=True)))
            best = np.where(known, losses.argmin(axis=1) if len(model.languages) else 0, len(model.languages))
            score = np.where(known, 1 / np.maximum(1, chance.sum(axis=1)), 0.0)
            return [pa.array(names[best], pa.string()), pa.array(score), pa.array(known & (score < SURE))]

        return compute

    return with_text_columns(df, text, fields, prepare)

"""A quality classifier that learns from overlapping heuristics, not labels."""

from __future__ import annotations

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.frames import drawn, fresh_names, with_results
from eddy.session import ship_package

SYMBOLS = "#*$%&|<>!"
ABSTAIN, GOOD, BAD = range(3)
#: Labeller to the values of its measure up to which, or from which, a text is
#: good or bad; between them it abstains.
LABELLERS = {
    "symbols": (0.1, 0.4),  # signs for each word
    "shouting": (0.2, 0.6),  # upper-case share of the first letters of words
    "odd_endings": (0.2, 0.5),  # words that end in something else than a letter, digit or . , ; : ?
    "same_words": (0.55, 0.8),  # words that the text has already had, less those any long text repeats
    "stuttering": (0.02, 0.2),  # words equal to the one before
    "same_lines": (0.1, 0.3),  # lines equal to an earlier one
}


def measure(text: str | None) -> tuple[list[float], Counter, int]:
    """The labellers' measures, how often words end in which two characters,
    and the number of words."""
    words = (text or "").split()
    n = len(words)
    if not n:
        return [0.0] * len(LABELLERS), Counter(), 0
    endings = Counter([w[-2:] for w in words])
    odd = sum(k for e, k in endings.items() if not e[-1].isalnum() and e[-1] not in ".,;:?")
    shouted = sum(k for e, k in endings.items() if e.isupper())
    lines = [x for x in text.split("\n") if x]
    return [sum(map(text.count, SYMBOLS)) / n, shouted / n, odd / n, 1 - min(1.0, len(set(words)) / min(n, 12 * math.sqrt(n))),
            sum(map(str.__eq__, words, words[1:])) / n, 1 - len(set(lines)) / max(len(lines), 1)], endings, n


def votes(values: list[float]) -> int:
    """The votes of all labellers in one number, base three."""
    code = 0
    for value, (good, bad) in zip(values, LABELLERS.values()):
        code = 3 * code + (GOOD if value <= good else BAD if value >= bad else ABSTAIN)
    return code


def unpack(codes: np.ndarray) -> np.ndarray:
    return codes[:, None] // 3 ** np.arange(len(LABELLERS))[::-1] % 3


def estimate(codes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns and how often they occur.

    Returns the probability of bad quality for each pattern, and how often each
    labeller gives each vote on good and on bad texts. It starts from the share
    of bad votes; nobody says which labellers are right.
    """
    ballots = unpack(codes)
    bad = np.clip((ballots == BAD).sum(axis=1) / 2, 0.02, 0.98)
    for _ in range(rounds):
        likelihood, tables = [], []
        for belief in (1 - bad, bad):
            weight = belief * counts
            table = np.stack([np.bincount(b, weight, 3) + 0.1 for b in ballots.T])
            table /= table.sum(axis=1, keepdims=True)
            tables.append(table)
            likelihood.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + sum(np.log(t[b]) for t, b in zip(table, ballots.T)))
        bad = 1 / (1 + np.exp(np.clip(likelihood[0] - likelihood[1], -50, 50)))
    return bad, np.stack(tables)


def features(values: list[float], endings: Counter, n: int, size: int) -> tuple[list[int], list[float]]:
    """Hashed features: the endings of words by their share, and each measure
    in steps of a tenth."""
    keys = [crc32(e.encode()) % size for e in endings] + [crc32(b"%d:%d" % (i, min(10, int(10 * v)))) % size for i, v in enumerate(values)]
    return keys, [math.sqrt(k / n) for k in endings.values()] + [1.0] * len(values)


def fit(rows: list[tuple[list[int], list[float], float]], size: int, rounds: int = 8, rate: float = 0.3) -> np.ndarray:
    """Weights of a logistic scorer for the probability of bad quality."""
    weights, seen = np.zeros(size), np.full(size, 1e-6)
    for _ in range(rounds):
        for keys, values, target in rows:
            values = np.array(values)
            gradient = (1 / (1 + math.exp(-max(-50.0, min(50.0, float(weights[keys] @ values))))) - target) * values
            np.add.at(seen, keys, gradient ** 2)
            np.subtract.at(weights, keys, rate * gradient / np.sqrt(seen[keys]))
    return weights


def quality_scores(docs: DataFrame, sample: int = 4000, size: int = 1 << 14, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality``, the probability that a text is worth keeping,
    and ``kept``, whether it is at least one half.

    Heuristic labellers vote on every document. Expectation-maximisation over
    the counts of their vote patterns, at most 3 to the power of the number of
    labellers, estimates how far each can be trusted. The resulting beliefs are
    the labels for a linear scorer over hashed features, which is trained on
    at most ``sample`` different documents chosen by the hash of their id and
    text, and then scores every document. Null and wordless texts have quality
    0. Columns with the names of results are replaced. Only texts of the sample
    are shuffled.
    """
    spark = docs.sparkSession
    ship_package(spark)

    @F.pandas_udf("int")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(measure(t)[0]) for t in texts], dtype="int32")

    @F.pandas_udf("code int, keys array<int>, shares array<double>")
    def featurize(texts: pd.Series) -> pd.DataFrame:
        measured = [measure(t) for t in texts]
        return pd.DataFrame([(votes(m[0]), *features(*m, size)) for m in measured], columns=["code", "keys", "shares"])

    patterns = docs.select(vote(F.col(text_col)).alias("code")).groupBy("code").count().orderBy("code").collect()
    codes, counts = (np.array([r[i] for r in patterns], np.int64) for i in (0, 1))
    belief = dict(zip(codes.tolist(), estimate(codes, counts)[0].tolist())) if patterns else {}
    chosen = drawn(docs, sample, int(counts.sum()), id_col, text_col)
    rows = chosen.select("draw", featurize("text").alias("f")).orderBy("draw").limit(sample).select("f.*").collect()
    weights = spark.sparkContext.broadcast(fit([(r["keys"], r["shares"], belief[r["code"]]) for r in rows], size))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = []
        for m in map(measure, texts):
            keys, shares = features(*m, size)
            out.append(1 / (1 + math.exp(max(-50.0, min(50.0, float(weights.value[keys] @ np.array(shares)))))) if m[2] else 0.0)
        return pd.Series(out, dtype="float64")

    scored = docs.select(*with_results(docs, {"quality": score(F.col(text_col))}))
    return scored.select(*with_results(scored, {"kept": F.col("quality") >= 0.5}))


def good_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that ``quality_scores`` keeps, with the columns of ``docs``."""
    copies = fresh_names(docs, *(f"own_{c}" for c in docs.columns))
    both = docs.select("*", *[F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, copies) if c in ("quality", "kept")])
    own = dict(zip(docs.columns, copies))
    scored = quality_scores(both, **options).where("kept")
    return scored.select(*[F.col(f"`{own[c]}`").alias(c) if c in ("quality", "kept") else F.col(f"`{c}`") for c in docs.columns])

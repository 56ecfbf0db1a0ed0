"""Find credentials in texts: known forms, and strings that look random."""

from __future__ import annotations

import hashlib
import random
import re
import string

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.frames import drawn, with_results
from eddy.session import ship_package

KINDS = ("assign", "access", "hex", "random")
EITHER_CASE = lambda word: "".join(f"[{c}{c.upper()}]" for c in word)
ASSIGN = re.compile("(" + "|".join(map(EITHER_CASE, ("password", "passwd", "secret", "token"))) + "|" + EITHER_CASE("api") + "_?" + EITHER_CASE("key")
                    + r""")["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % SHORTEST)
IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_-]{5,}")
ALPHABETS = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.hexdigits[:16],
             string.ascii_uppercase + string.digits, string.ascii_letters + string.digits + "_-")


def transitions(samples: list[str]) -> np.ndarray:
    """Log-probability of each ASCII character after another, from samples."""
    counts = np.full((128, 128), 0.05)
    for s in samples:
        codes = np.frombuffer(s.encode("ascii"), np.uint8)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def random_strings(n: int, seed: int = 11) -> list[str]:
    """Labelled samples of random strings, drawn from the alphabets of keys."""
    draw = random.Random(seed)
    return ["".join(draw.choices(ALPHABETS[i % len(ALPHABETS)], k=draw.randint(20, 64))) for i in range(n)]


def ordinary_strings(words: list[str], n: int, seed: int = 12) -> list[str]:
    """Labelled samples of long strings that are no secrets: words joined to names,
    paths and headings, numbers and dates between them, rules of one character,
    and sequences of bases."""
    draw, words = random.Random(seed), words or ["word"]
    number = lambda: str(draw.randrange(10 ** draw.randint(1, 8))).zfill(draw.choice([0, 4, 12]))
    date = lambda: f"{draw.randint(1990, 2035)}-{draw.randint(1, 12):02}-{draw.randint(1, 28):02}"
    cases = (str.lower, str.capitalize, str.upper)

    def joined() -> str:
        case, mark = draw.choice(cases), draw.choice(["", "-", "_", "/"])
        parts = [case(draw.choice(words)) for _ in range(draw.randint(2, 6))]
        parts[0] = draw.choice([parts[0], parts[0].lower()])
        if draw.random() < 0.4:
            parts.insert(draw.randint(1, len(parts)), draw.choice([number, date])())
        return mark.join(parts)

    rule = lambda: draw.choice(string.ascii_letters + string.digits * 2 + "-_=+/" * 8) * draw.randint(20, 40)
    bases = lambda: "".join(draw.choices("ACGT", k=draw.randint(20, 60)))
    return [draw.choices([joined, rule, bases, number], [16, 2, 1, 1])[0]() for _ in range(n)]


def train(ordinary: list[str], randoms: list[str]) -> np.ndarray:
    """How much likelier each step between two characters is in random strings
    than in ordinary identifiers, as a log-ratio."""
    return transitions(randoms) - transitions(ordinary)


def find_secrets(text: str, model: np.ndarray, threshold: float) -> list[tuple[int, int, str]]:
    """Spans as (start, end, kind), in code points with the end exclusive.

    The first three kinds follow fixed patterns; a ``random`` span is what lies
    between those spans in a run of key characters, if it has 20 or more and
    their log-likelihood ratio is over the threshold for each step on average.
    """
    spans = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    taken, at = [], 0
    for start, end, _ in sorted(spans):
        if not taken or end > taken[-1][1]:
            taken.append((start, end))
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        while start < end:
            # Of the spans that end after the start, this one begins first.
            cut, after = taken[at] if at < len(taken) and taken[at][0] < end else (end, end)
            if cut - start >= SHORTEST:
                codes = np.frombuffer(text[start:cut].encode("ascii"), np.uint8)
                if model[codes[:-1], codes[1:]].mean() > threshold:
                    spans.append((start, cut, "random"))
            start = after
            at += after < end
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def written(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def sample_identifiers(docs: DataFrame, sample: int, id_col: str, text_col: str) -> list[str]:
    """Ordinary identifiers: the words of at most ``sample`` different documents,
    chosen by the hash of their id and text, that hold no digit."""
    chosen = drawn(docs, sample, docs.count(), id_col, text_col).orderBy("draw").limit(sample)
    rows = chosen.select(F.explode(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"({IDENTIFIER.pattern})"))).alias("word"))
    return sorted(r["word"] for r in rows.where("NOT word RLIKE '[0-9]'").distinct().collect())


def secret_scan(docs: DataFrame, threshold: float = 1.0, sample: int = 300, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets of each whole text.

    Adds ``n_assign`` (a credential name given a value), ``n_access`` (access
    key ids), ``n_hex`` (long hex strings), ``n_random``, ``spans``
    (``kind:start:end`` by start, comma-joined) and ``base_sha256``, the digest
    of the spans of the first three kinds written the same way. A null text is
    empty; columns with the names of results are replaced.

    What looks random is judged by two Markov chains over characters, one
    trained on random strings, one on names, paths and numbers made from the words
    of at most ``sample`` documents; every document is scanned. Only texts of the sample are shuffled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ordinary = sample_identifiers(docs, sample, id_col, text_col)
    model = spark.sparkContext.broadcast(train(ordinary_strings(ordinary, 20_000), random_strings(20_000)))

    @F.pandas_udf("n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find_secrets(text or "", model.value, threshold)
            kinds = [s[2] for s in spans]
            base = written([s for s in spans if s[2] != "random"])
            rows.append((*map(kinds.count, KINDS), hashlib.sha256(base.encode()).hexdigest(), written(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])

    found = scan(F.col(text_col))
    names = ("n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans")
    held = docs.withColumn("found_secrets", found)
    return held.select(*with_results(docs, {n: F.col("found_secrets")[n] for n in names}))

"""Ranked search, conversation repair and shingle similarity against plain versions."""

from __future__ import annotations

import glob
import math
import os
import random
import re
import tempfile
import time
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from eddy.llm import dialogues, frames, jaccard, search

BLANK = "\x20\x09\x0a\x0b\x0c\x0d"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_search(docs, items, top):
    """The best documents for each item, by scoring every pair."""
    terms = lambda text: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    bags = [(doc, terms(text)) for doc, text in docs]
    filled, total = sum(bool(t) for _, t in bags), sum(len(t) for _, t in bags)
    holding = Counter(w for _, t in bags for w in set(t))
    weight = lambda w: math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[w] + 1)))
    out = []
    for item, text in items:
        scores = []
        for doc, t in bags:
            tf, m = Counter(t), 25 + 75 * len(t) * filled // max(total, 1)
            score = sum(weight(w) * (1_000_000_000 * tf[w] // (1000 * tf[w] + 8 * m)) for w in terms(text))
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:top], 1)]
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_search_equals_scoring_every_pair(spark, block_bytes):
    draw = random.Random(7)
    words = ["Éa", "éa", "ÉA", "b2", "B2", "x", "Straße", "日本", "rare", "é"]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", "-", "\n", "\x7f", "_"]) for _ in range(n))
    docs = [(i, text(draw.randint(1, 9))) for i in range(200)] + [(None, "rare x"), (500, None), (501, "?!"), (502, ""), (503, "x " * 5000)]
    docs += [(i, "b2 rare, others") for i in range(600, 660)] + [(7, "b2 rare, others")] * 3
    items = [(1, "rare b2 b2"), (2, text(6)), (3, None), (4, "unknown"), (5, "..."), (6, "STRASSE straße"), (1, "x")]
    found = search.ranked_search(spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("item_id", F.lit(0)),
                                 spark.createDataFrame(items, "item_id int, text string"), top=4, block_bytes=block_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == Counter(plain_search(docs, items, 4))


def test_search_in_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search.ranked_search(docs.limit(0), items).count() == 0
    assert search.ranked_search(docs, items.limit(0)).count() == 0


FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns):
    """Faults, and the cheapest repair found by trying every sequence of edits
    with at most one insertion before each turn and at the end."""
    seen, faults = set(), []
    for _, role, text in turns:
        said = text.strip(BLANK)
        faults.append("b" if not said else "d" if (role, text) in seen else "-" if said[-1] in ".!?" else "t")
        seen.add((role, text))
    best = None
    for edits in product(*(["D", "K", "R", "ID", "IK", "IR"] for _ in turns), ["", "I"]):
        audit, cost, last, lines, place = "".join(edits), 0, "", [], 0
        for edit in audit:
            turn = turns[place] if edit != "I" else None
            if edit == "I" or edit == "R":
                role = {"u": "assistant"}.get(last, "user")
            elif edit == "K":
                role = turn[1]
            cost += {"K": 0, "R": 1, "D": 2, "I": 5}[edit]
            if edit in "KR":
                if faults[place] in "bd" or edit == "R" and role[0] == turn[1][:1]:
                    break
                cost += 5 * (faults[place] == "t")
            if edit != "D":
                if role[:1] not in FOLLOWS[last] or not role[:1]:
                    break
                last = role[0]
                lines.append(f"{role}:{turn[2] if turn else ''}")
            place += edit != "I"
        else:
            if last in ("", "a") and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, lines
    return Counter(faults), best


# All turns below are made up for the tests.
def test_repairs_are_the_cheapest(spark):
    draw = random.Random(3)
    rows = [(conv, draw.choice([None, *range(6)]), draw.choice(["user", "user", "assistant", "assistant", "system", "tool", None, ""]),
             draw.choice(["Yes.", "No!", "cut o", " ", None, "", "Why? \n", "c", "d", "Ok."])) for conv in range(60) for _ in range(draw.randint(1, 5))]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("fault", F.lit(1))
    told, lines = {r.conv_id: r for r in dialogues.repair_report(turns).collect()}, defaultdict(list)
    for r in dialogues.repaired_turns(turns).orderBy("place").collect():
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    for conv in range(60):
        own = sorted(((t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x in rows if c == conv),
                     key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        faults, (cost, audit, repaired) = plain_repair(own)
        r, numbers = told[conv], {t for t, _, _ in own if t is not None}
        assert (r.cost, r.audit, lines[conv]) == (cost, audit, repaired)
        assert (r.blank, r.duplicate, r.truncated) == (faults["b"], faults["d"], faults["t"])
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_long_conversation_and_no_id(spark):
    rows = [(None, i, "assistant" if i % 2 else "user", f"Turn {i}." + "x" * (i == 700) * 100_000) for i in range(1000)]
    turns = spark.createDataFrame(rows, "conv_id string, turn bigint, role string, text string")
    report, = dialogues.repair_report(turns).collect()
    # One turn lacks its end, and dropping it costs less than keeping it; so does dropping its neighbour.
    assert (report.conv_id, report.truncated, report.illegal, report.cost) == (None, 1, 0, 4)
    assert len(report.audit) == 1000 and report.audit.count("D") == 2
    assert dialogues.repaired_turns(turns).count() == 998
    assert dialogues.repair_report(turns.limit(0)).count() == 0


def test_stretches_give_the_repair_of_the_whole(spark, monkeypatch):
    draw = random.Random(5)
    rows = [(draw.choice(["user", "assistant"]), draw.choice(["A.", "b", "C!", ""]) + str(i) * draw.randint(0, 1) + ".") for i in range(400)]

    def repaired(stretch):
        monkeypatch.setattr(dialogues, "STRETCH", stretch)
        repair, edits = dialogues.Repair(1), ""
        for i, (role, text) in enumerate(rows):
            edits += "".join(e for e, _ in repair.add(i, role, text, draw_fault[i]))
        return edits + "".join(e for e, _ in repair.advance(True)), repair.cost

    draw_fault = [draw.choice("bdt----") for _ in rows]
    assert repaired(7) == repaired(31) == repaired(1000)


def shingles(text):
    words = (text or "").translate(LOWER).strip(BLANK)
    words = re.split(f"[{BLANK}]+", words) if words else []
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def test_similar_sets_share_a_signature():
    draw = np.random.default_rng(1)
    bands = jaccard.Bands(80, 3000)
    for size in [4, 5, 9, 12, 20, 33, 60, 150, 700, 2000]:
        for _ in range(60):
            x = np.unique(draw.integers(0, 1 << 63, size, np.uint64))
            lost = draw.integers(0, len(x) // 5 + 1)
            added = max((5 * (len(x) - lost)) // 4 - len(x), 0)
            y = np.unique(np.concatenate((x[lost:], draw.integers(0, 1 << 63, draw.integers(0, added + 1), np.uint64))))
            if 100 * (len(x) - lost) >= 80 * len(np.union1d(x, y)) and len(np.union1d(x, y)) > len(np.intersect1d(x, y)):
                assert np.intersect1d(bands.signatures(x), bands.signatures(y)).size


def test_kept_rows_leave_no_shuffle_files(spark):
    def shuffled():
        roots = os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()).split(",")
        return {path for root in roots for path in glob.glob(f"{root}/**/blockmgr-*/*/shuffle_*.data", recursive=True)}

    before = shuffled()
    spark.range(1000).repartition(4, "id").groupBy("id").count().count()
    assert shuffled() - before
    before = shuffled()
    rows = frames.kept(spark.range(1000).repartition(3, "id").withColumn("twice", F.col("id") * 2))
    deadline = time.monotonic() + 20  # files are removed in the background
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert rows.agg(F.sum("twice")).first()[0] == 999_000

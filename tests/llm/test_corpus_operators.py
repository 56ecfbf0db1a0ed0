"""Operators that compare, select or arrange documents."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from eddy.llm import mixing, packing, patterns, simhash, warc
from eddy.llm.components import connected


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(5, i) for i in range(100, 130)] + [(7, 7)]
    found = {r.node: r.component for r in connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 10 for i in range(11, 41)} | {i: 5 for i in range(100, 130)}


def test_fingerprints_link_as_in_brute_force(spark):
    draw = random.Random(4)
    values = [draw.getrandbits(64) for _ in range(60)]
    for v in values[:40]:
        values += [v ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for _ in range(3)]
    values = sorted(set(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    nodes = spark.createDataFrame(list(enumerate(signed)), "node bigint, fingerprint bigint")
    for bits in (0, 1, 2, 4):
        expected = {(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= bits}
        found = [(max(r), min(r)) for r in simhash.linked_fingerprints(nodes, bits).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_near_duplicates_without_or_with_shared_ids(spark):
    # A chain of fingerprints, each one or two bits from the next, found by changing words.
    draw = random.Random(8)
    print_of = lambda t: simhash.fingerprint(t, 3)
    apart = lambda a, b: ((print_of(a) ^ print_of(b)) & (1 << 64) - 1).bit_count()
    words = [f"w{i}" for i in range(400)]

    def change(text):
        at = draw.randrange(400)
        return " ".join("other" if i == at else w for i, w in enumerate(text.split()))

    first = " ".join(words)
    middle = next(t for t in iter(lambda: change(first), None) if 0 < apart(first, t) <= 2)
    last = next(t for t in iter(lambda: change(change(middle)), None) if 0 < apart(middle, t) <= 2 and apart(first, t) > 2)
    rows = [(1, first), (None, middle), (3, last), (5, "an unrelated text of its own"), (5, last + " "), (None, "no id here"), (None, "no id here")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, mark string")
    found = Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == Counter([(1, 1), (None, 1), (3, 1), (5, 5), (5, 1), (None, None), (None, None)])
    left = simhash.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(1, first), (5, rows[3][1]), (None, "no id here"), (None, "no id here")])


def test_shares_stop_at_the_limit():
    shares = mixing.share_out({"a": 10, "b": 1000, None: 500}, (5, 2, 1), 3)
    assert shares["a"] == 30 and abs(sum(shares.values()) - 1510) < 1e-6 and abs(shares["b"] / shares[None] - 2) < 1e-9


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(6)
    docs = spark.createDataFrame([(i, "w " * draw.randint(0, 40), draw.choice(["a", "a", "a", "b", None]), 1) for i in range(3000)],
                                 "doc_id bigint, text string, source string, copies int")
    rows = mixing.mixed(docs).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r["size"]
    assert len(rows) == 3000 and all(abs(taken[s] - t) <= 60 for s, t in target.items())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    again = {(r.doc_id, r.copies) for r in mixing.mixed(docs).collect()}
    assert again == {(r.doc_id, r.copies) for r in rows} and mixing.mixed(docs.limit(0)).count() == 0


def test_every_run_of_like_documents_gets_its_share(spark):
    draw = random.Random(7)
    docs = spark.createDataFrame([(i, "w " * draw.randint(0, 9), draw.choice(["a", "a", "b", None])) for i in range(900)], "doc_id bigint, text string, source string")
    by_source = defaultdict(list)
    for r in mixing.mixed(docs).collect():
        by_source[r.source].append((r["size"], r.doc_id, r.copies, r.target / r.source_size))
    for rows in by_source.values():
        over = np.cumsum([copies - rate for _, _, copies, rate in sorted(rows)])
        assert max(0, over.max()) - min(0, over.min()) < 1 + 1e-6


def test_mix_takes_rows_without_ids_one_by_one(spark):
    texts = [("a", "w " * (1 + i % 9)) for i in range(40)] + [("b", "w " * (1 + i % 9)) for i in range(400)]
    docs = spark.createDataFrame([(None, s, t) for s, t in texts], "doc_id bigint, source string, text string")
    rows = mixing.mixed(docs).groupBy("source").sum("copies").collect()
    mixed = Counter(r.source for r in mixing.mix(docs).collect())
    assert mixed == {r.source: r[1] for r in rows} and mixed["a"] > 100 and mixed["b"] < 400


def test_patterns_use_every_piece_once():
    draw = np.random.default_rng(1)
    lengths, counts = np.unique(draw.integers(1, 129, 4000), return_counts=True)
    used = Counter()
    chosen = patterns.fill_patterns(lengths, counts, 256, 0.0005, 3000)
    for items, times in chosen:
        assert lengths[items].sum() <= 256
        used.update({int(lengths[i]): 0 for i in items})
        for i in items:
            used[int(lengths[i])] += times
    assert used == dict(zip(lengths.tolist(), counts.tolist()))
    assert sum(t for _, t in chosen) <= 1.02 * (lengths * counts).sum() / 256 + 1


def test_archive_round_trip(spark, scratch):
    rows = [(3, "http://a/é b", "same"), (1, None, "same"), (2, "http://c", None), (4, "http://d", ""), (5, "http://e", "line\r\n\r\nline é"), (None, "http://f", "same")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, digest string")
    index = warc.write_archives(pages, scratch)
    found = {r.page_id: r for r in warc.read_records(index, scratch).collect()}
    assert len(found) == 6 and all(r.intact for r in found.values())
    assert (found[3].record_type, found[3].refers_to, found[3].payload_bytes) == ("revisit", 1, 4)
    assert found[1].record_type == "response" and found[4].refers_to == 2 and found[None].refers_to == 1
    assert bytes(found[5].payload).decode() == "line\r\n\r\nline é"
    some = warc.read_records(index.where("page_id IN (1, 5)"), scratch)
    assert sorted(r.page_id for r in some.collect()) == [1, 5]
    all_full = warc.read_records(warc.write_archives(pages, scratch, revisit_from=5), scratch)
    assert {r.record_type for r in all_full.collect()} == {"response"}
    assert warc.archived_pages(pages.limit(0)).count() == 0


def test_archive_of_repetitive_pages(spark, scratch):
    pages = spark.range(60).selectExpr("id AS page_id", "'u' AS url", "concat(id, repeat('<p>again</p>', 100000)) AS html")
    index = warc.write_archives(pages.coalesce(1), scratch)
    read = warc.read_records(index, scratch, unpacked=3_000_000)
    assert read.where("intact AND payload_bytes = octet_length(payload)").agg(F.count_distinct("page_id")).first()[0] == 60


def test_archived_pages_equal_brute_force(spark):
    draw = random.Random(9)
    pages = [(i, None if i % 7 == 0 else f"http://x/{i} é?q=\t", draw.choice([None, "", "a", "é\r\n\r\n", "b" * draw.randint(1, 5000)])) for i in range(150)]
    first = {}
    for i, _, html in pages:
        first.setdefault(html or "", i)
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.intact)
             for r in warc.archived_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(5)).collect()}
    for i, _, html in pages:
        data, keeps = (html or "").encode(), first[html or ""] == i
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert found[i] == (len(data), digest, "response" if keeps else "revisit", None if keeps else first[html or ""], True)


def test_pipeline_runs(spark, data_dir):
    import corpus_pipeline

    rows = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert rows.count() > 0 and rows.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0


def test_pipeline_stages_bear_odd_rows_and_empty_tables(spark, data_dir, scratch):
    import corpus_pipeline

    real = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    nothing = real.select([F.lit(None).cast(f.dataType).alias(f.name) for f in real.schema]).limit(3)
    some = real.where("doc_id < 40")
    odd = (some.union(some).union(nothing).union(some.withColumn("doc_id", F.lit(None).cast(real.schema["doc_id"].dataType)))
           .union(some.limit(1).withColumn("text", F.repeat("text", F.lit(300)))))
    for number, docs in enumerate((odd, real.limit(0))):
        for name, stage in corpus_pipeline.STAGES:
            path = os.path.join(scratch, f"{number}-{name}")
            stage(spark, docs, data_dir).write.parquet(path)
            columns, docs = docs.columns, spark.read.parquet(path)
            assert docs.columns == columns or name == "packing"
        assert (docs.count() > 0) == (number == 0)

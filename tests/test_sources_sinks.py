"""Readers and writers on files the tests write themselves."""

from __future__ import annotations

import glob
import os

import pytest

from eddy.operators import users
from eddy.sinks.text import write_lines
from eddy.plans.sources import input_format_scan
from eddy.sources import csv, formats, sequence


def _part_files(path):
    return sorted(glob.glob(os.path.join(path, "part-*")))


def test_ordered_export_across_files(spark, scratch):
    rows = [(i, "M" if i % 2 else "F", (i * 7) % 60, str(i % 5), "z") for i in range(200)]
    df = spark.createDataFrame(rows, "user_id bigint, gender string, age int, occupation string, zipcode string")
    ordered = users.users_by_age_desc(df)
    out = os.path.join(scratch, "users")
    from pyspark.sql import functions as F
    write_lines(users.two_space_line(ordered, ("user_id", "gender", "age", "occupation")), out,
                max_files=3, order_by=[F.col("age").desc()])
    files = _part_files(out)
    assert len(files) <= 3
    ages = [int(line.split("  ")[2]) for f in files for line in open(f, encoding="utf-8").read().splitlines()]
    assert ages == sorted(ages, reverse=True) and len(ages) == 200


def test_sequence_file(spark, scratch):
    path = os.path.join(scratch, "seq")
    spark.sparkContext.parallelize([(1, "张三"), (2, "b")]).saveAsSequenceFile(path)
    got = sorted((r.key, r.value) for r in sequence.read_sequence_file(spark, path, "int").collect())
    assert got == [(1, "张三"), (2, "b")]


def test_delimited_reader_is_strict(spark, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "s.csv"), "w", encoding="utf-8") as f:
        f.write("1::张三::20\n2::李四::21")
    df = csv.read_delimited(spark, folder, "id INT, name STRING, age INT", sep="::")
    assert sorted(tuple(r) for r in df.collect()) == [(1, "张三", 20), (2, "李四", 21)]
    with open(os.path.join(folder, "s.csv"), "a", encoding="utf-8") as f:
        f.write("\nx::bad::y")
    with pytest.raises(Exception):
        csv.read_delimited(spark, folder, "id INT, name STRING, age INT", sep="::").collect()


def test_kafka_rows_decode_to_topic_records(spark):
    import datetime as dt

    from eddy.operators import orders
    from eddy.sources.topic import decode_kafka

    # Rows shaped like Spark's Kafka source output; the messages are made up.
    raw = spark.createDataFrame(
        [(b"1001", b"1001@pen@3", "order_events", 2, 17, dt.datetime(2024, 1, 1), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int")
    rec = decode_kafka(raw)
    assert rec.columns == ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value"]
    row = orders.parse_orders(rec).first()
    assert (row.kafka_partition, row.kafka_offset, row.user_id, row.product, row.amount) == (2, 17, 1001, "pen", 3)


def test_jdbc_snapshot_options_are_partitioned():
    from eddy.sources.jdbc import STUDENT_COLUMNS, snapshot_options

    opts = snapshot_options("jdbc:example://db/school", "student", STUDENT_COLUMNS, "id", 1, 10_000, 16,
                            user="reader", password="made-up")
    assert opts["numPartitions"] == "16" and opts["partitionColumn"] == "id"
    assert opts["dbtable"] == "(SELECT id, name, sex, age, department FROM student) snapshot"


def _write(folder, name, data):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_delimited_files_as_a_sql_table(spark, scratch):
    _write(scratch, "t.csv", b"1;x y\n2;z\n")
    csv.register_csv_table(spark, "made_up_pairs", scratch, "n INT, word STRING", sep=";")
    assert spark.sql("SELECT sum(n), max(word) FROM made_up_pairs").first() == (3, "z")


def test_scans_through_named_formats(spark, scratch, data_dir):
    _write(scratch, "t.txt", "ab\né\nlast\n".encode())
    rows = formats.scan_hadoop(spark, scratch, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
                               "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text", "at BIGINT, line STRING")
    assert sorted(map(tuple, rows.collect())) == [(0, "ab"), (3, "é"), (6, "last")]
    assert sorted(r.value for r in formats.scan(spark, scratch, "text").collect()) == ["ab", "last", "é"]
    root = os.path.join(data_dir, "sf0.001")
    scanned = input_format_scan(spark, root, "parquet", "student_db")
    assert scanned.exceptAll(spark.read.parquet(os.path.join(root, "student_db.parquet"))).isEmpty() and scanned.count() > 0

"""Splitting of CSV and JSON Lines objects; all contents are made up for the test."""

import csv
import io
import random

import pytest

from curata.sources import records as rec


def _object(pick, crlf):
    out = io.StringIO()
    write = csv.writer(out, lineterminator="\r\n" if crlf else "\n").writerow
    write(["b", "a", "other"])
    for _ in range(pick.randint(0, 40)):
        write(["".join(pick.choice('ab",\n é') for _ in range(pick.randint(0, 12))) for _ in range(pick.randint(2, 3))])
        if pick.random() < 0.1:
            out.write("\n")
    text = out.getvalue()
    return text.rstrip("\r\n") if pick.random() < 0.5 and not text.endswith('"\n') else text


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 20])
def test_records_equal_those_of_a_reader_of_the_whole_object(spark, chunk_bytes):
    pick = random.Random(chunk_bytes)
    texts = {f"o{i}": _object(pick, i % 2 == 0) for i in range(12)} | {"stray": 'b,a\n5" pipe,x"y\n"q"z,"two\n\n""lines"""\n', "header": "a,b"}
    objects = spark.createDataFrame([(k, True, text.encode()) for k, text in texts.items()], "object_key string, is_csv boolean, content binary")
    chunks = rec.content_chunks(objects, chunk_bytes)
    states = rec.chunk_states(chunks).cache()
    found = {(r.object_key, r.source_row): (r.a, r.b) for r in rec.named_fields(rec.split_records(chunks, states), ("a", "b")).collect()}
    expected, counts = {}, {}
    for key, text in texts.items():
        rows = list(csv.DictReader(io.StringIO(text, newline="")))
        counts[key] = len(rows) + 1
        expected |= {(key, i): (row["a"], row["b"]) for i, row in enumerate(rows, 1)}
    assert found == expected
    assert {r.object_key: r.records for r in states.filter("records IS NOT NULL").collect()} == counts


@pytest.mark.parametrize("chunk_bytes", [1, 5, 1 << 20])
def test_lines_keep_blank_ones_and_quotes(spark, chunk_bytes):
    texts = {"a": '{"x": "1\n\n \r\nlast', "b": "one\n", "c": "\n\n", "d": ""}
    objects = spark.createDataFrame([(k, False, text.encode()) for k, text in texts.items()], "object_key string, is_csv boolean, content binary")
    chunks = rec.content_chunks(objects, chunk_bytes)
    states = rec.chunk_states(chunks).cache()
    found = {(r.object_key, r.record): r.text for r in rec.split_records(chunks, states).collect()}
    assert found == {("a", 0): '{"x": "1', ("a", 1): "", ("a", 2): " ", ("a", 3): "last", ("b", 0): "one", ("c", 0): "", ("c", 1): ""}
    assert {r.object_key: r.records for r in states.filter("records IS NOT NULL").collect()} == {"a": 4, "b": 1, "c": 2, "d": 0}

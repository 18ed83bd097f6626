"""Operators on pages, vectors and conversations, on small built rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deliverylens.llm import archive, chat, neighbours
from deliverylens.llm.common import work_folder
from deliverylens.llm.tokens import tokenizer_file

PAGES = "page_id BIGINT, url STRING, html STRING, digest STRING"


def test_archive_returns_original_records(spark):
    long = "<p>é</p>" * 40
    rows = [(3, "u3", long, None), (1, "u1", long, "x"), (2, "u2", "short", None), (4, "u4", "short", None), (5, None, None, None), (6, "a\r\nb", long, None)]
    table, folder = spark.createDataFrame(rows, PAGES), work_folder(spark)
    archive.write_archive(table, folder)
    records = {r.page_id: r for r in archive.read_archive(spark, folder).collect()}
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    for page, _, html, _ in rows:
        assert bytes(records[page].payload).decode() == (html or "")
    assert bytes(records[1].record).endswith(long.encode() + b"\r\n\r\n") and bytes(records[3].record).endswith(b"Content-Length: 0\r\n\r\n\r\n\r\n")
    for record in records.values():
        assert len(re.findall(r"^WARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r$", record.header, re.M)) == 1
        assert ("WARC-Type: revisit" in record.header) == (f"WARC-Profile: {archive.SAME_PAYLOAD}\r\n" in record.header)
    found = {r.page_id: r for r in archive.archived_pages(table).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("response", None), 3: ("revisit", 1), 6: ("revisit", 1), 2: ("response", None), 4: ("response", None), 5: ("response", None),
    }
    assert all(r.payload_digest == hashlib.sha256((h or "").encode()).hexdigest() for k, _, h, _ in rows for r in [found[k]])
    assert archive.archived_pages(table.limit(0)).count() == 0


def test_archive_keeps_repeated_rows_and_rows_without_id(spark):
    texts = {"repeated": "<p>a</p>" * 40, "nameless": "<p>b</p>" * 40, "both": "<p>c</p>" * 40}
    rows = [*[(1, "u", texts["repeated"], None)] * 3, *[(None, "v", texts["nameless"], None)] * 2, (None, "w", texts["both"], None), (2, "w", texts["both"], None)]
    table, folder = spark.createDataFrame(rows, PAGES).repartition(3), work_folder(spark)
    archive.write_archive(table, folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    found = sorted((str(r.page_id), bytes(r.payload).decode()) for r in archive.read_archive(spark, folder).collect())
    assert found == sorted((str(page), html) for page, _, html, _ in rows)


def test_nearest_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(300, 8)).astype(np.float32)
    vectors[50:70] = vectors[0]  # more copies than an answer holds
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    odd = [(1000, None, 0), (1050, [0.0] * 8, 0), (1100, [float("nan")] * 8, 0), (1150, [1.0] * 3, 0), (1200, [None] * 8, 0), (None, rows[0][1], 0)]
    table = spark.createDataFrame([*rows, *odd, rows[1]], "vec_id BIGINT, embedding ARRAY<FLOAT>, class_id INT")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    found: dict[int, list] = {}
    for r in neighbours.nearest_of_fiftieth(table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert [*found] == [*range(0, 300, 50)]
    for query, got in found.items():
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -9
        best = np.lexsort((np.arange(300), -scores))[:5]
        assert [v for v, _ in got] == best.tolist() and np.allclose([s for _, s in got], scores[best])
    assert neighbours.nearest_of_fiftieth(table.limit(0)).count() == 0


@pytest.mark.parametrize("axes", [32, 64])  # the first needs a wider reach, the second all rows
def test_nearest_meets_neighbours_across_many_blocks(spark, tmp_path, monkeypatch, axes):
    monkeypatch.setattr(neighbours, "PASS_NUMBERS", 1 << 12)  # several passes
    size = 250_000
    vectors = np.random.default_rng(5).normal(size=(size, axes)).astype(np.float32)
    column = pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), axes).cast(pa.list_(pa.float32()))
    pq.write_table(pa.table({"vec_id": np.arange(size), "embedding": column}), tmp_path / "vectors.parquet")
    found: dict[int, set] = {}
    for r in neighbours.nearest(spark.read.parquet(str(tmp_path / "vectors.parquet")), F.col("vec_id") % 1_000 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    scores = unit[::1_000] @ unit.T
    scores[np.arange(250), np.arange(0, size, 1_000)] = -9
    best = np.argpartition(-scores, 5, 1)[:, :5]
    met = [len(found[1_000 * k] & {*row}) / 5 for k, row in enumerate(best.tolist())]
    assert np.mean(met) >= 0.9


def test_vectors_without_structure_are_searched_along_a_curve(spark, tmp_path, monkeypatch):
    """The comparisons of queries with all rows stay those of the probes."""
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    monkeypatch.setattr(neighbours, "PROBES", 20)
    compared, plain = [], neighbours._compared_with_all
    monkeypatch.setattr(neighbours, "_compared_with_all", lambda rows, asked, most: compared.append(asked.num_rows) or plain(rows, asked, most))
    vectors = np.random.default_rng(8).normal(size=(6_000, 64)).astype(np.float32)
    found = neighbours.nearest_of_fiftieth(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id BIGINT, embedding ARRAY<FLOAT>")).collect()
    assert sum(compared) == 20
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    scores = unit[::50] @ unit.T
    scores[np.arange(120), np.arange(0, 6_000, 50)] = -9
    best = {(50 * q, int(v)) for q, row in enumerate(np.argsort(-scores)[:, :5]) for v in row}
    assert len(found) == 600 and len(best & {(r.query_id, r.vec_id) for r in found}) >= 540


def test_borders_of_a_curve_differ_where_many_vectors_share_a_place():
    sample = np.random.default_rng(6).normal(size=(3_000, 8))
    sample[:2_000] = sample[0] + sample[:2_000] * 1e-9
    for borders in neighbours.Curves(8, sample, 60).borders:
        assert len(borders) > 10 and (borders[1:] > borders[:-1]).all()


def test_neighbouring_places_of_a_hilbert_curve_touch():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    order = points[np.argsort(neighbours.hilbert_keys(points, 3))].astype(int)
    assert len({*neighbours.hilbert_keys(points, 3).tolist()}) == 512
    assert (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("text", ["<|end|>", "a <\\|end|> b", "<", "\\", "<\\\\|<|", ""])
def test_escaping_is_reversible(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not any(mark in chat.escape(text) for mark in chat.MARKS)


def test_conversations_read_back_from_their_ids(spark):
    # Made-up turns that hold the template's own marks.
    rows = [
        (1, 1, "assistant", "Sure <|end|><|turn|>"), (1, 0, "user", "é\n漢 <|endoftext|>"), (1, 2, "assistant", "\\"), (2, 0, None, None),
        (2, None, "assistant", "first"), (2, 0, "user", "tie"), (None, 0, "assistant", "x"),
    ]
    table = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    found = {r.conv_id: r for r in chat.formatted_conversations(table, tokenizer_file("byte_bpe_50k.json")).collect()}
    turns = {1: [("user", rows[1][3]), ("assistant", rows[0][3]), ("assistant", "\\")], 2: [("assistant", "first"), ("", ""), ("user", "tie")], None: [("assistant", "x")]}
    for conv, said in turns.items():
        loss = "".join(t for r, t in said if r == "assistant")
        row = found[conv]
        assert row.n_turns == len(said) and row.loss_chars == len(loss)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.formatted_conversations(table.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_a_long_conversation_over_many_tasks_keeps_its_order(spark):
    """Two conversations made up for the test, one of them with a null id, are each cut over several tasks."""
    table = spark.range(1200).selectExpr("IF(id % 3 = 0, NULL, 5L) AS conv_id", "CAST(id AS INT) AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "CAST(id AS STRING) AS text")
    path = tokenizer_file("byte_bpe_50k.json")
    reader = chat._tokenizer(path)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = chat.format_conversations(table, path).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    said = {(r.conv_id, r.place): chat.read_turn(np.frombuffer(r.ids, "<u4"), np.frombuffer(r.mask, np.int8), reader)[1] for r in turns}
    expected = {None: [k for k in range(1200) if k % 3 == 0], 5: [k for k in range(1200) if k % 3]}
    assert said == {(conv, place): str(k) for conv, ids in expected.items() for place, k in enumerate(ids)}

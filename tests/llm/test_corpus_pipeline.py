"""The whole way from raw documents to packed token ids, on small rows made up for the test."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from deliverylens.llm.packing import sequences
from deliverylens.llm.tokens import tokenizer_file

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
ENGLISH = "the water under this old bridge runs slowly while children look for small fish near stones and their mother reads".split()
GERMAN = "das wasser unter der alten brücke fließt langsam während kinder kleine fische zwischen steinen suchen und ihre mutter liest".split()


def test_pipeline_returns_the_ids_of_what_every_stage_keeps(spark, tmp_path):
    pick = random.Random(8)
    prose = lambda words, n: " ".join(pick.choices(words, k=n))
    texts = {k: (prose(GERMAN if k % 2 else ENGLISH, 60), "de" if k % 2 else "en") for k in range(40)}
    item = prose(ENGLISH, 30)
    texts |= {100: (texts[4][0], "en"), 101: (texts[5][0] + " noch", None), 102: (prose(ENGLISH, 20) + " " + item, "en"), 103: ("12 34 !", "en"), 104: (None, "de")}
    rows = [(k, text, lang, "web", len(text or "")) for k, (text, lang) in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).cache()
    assert sorted(r.doc_id for r in packed.collect()) == list(range(40))
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in sequences(packed).collect()}
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for r in packed.collect():
        ids = [*tokenizer.encode(texts[r.doc_id][0], add_special_tokens=False).ids, 0]
        assert whole[r.sequence_id][r.offset : r.offset + r.length] == ids


def test_pipeline_of_empty_tables_is_empty(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id BIGINT, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

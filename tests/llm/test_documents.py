"""Operators on document tables, against brute force and exact round trips on small built rows."""

from __future__ import annotations

import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deliverylens.llm import decontamination, language, licences, minhash, packing, wavelet
from deliverylens.llm.tokens import id_encoder, tokenizer_file

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, language STRING, band BIGINT"  # the last two clash with inner names
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BASE = "the quick brown fox jumps over the lazy dog while seven small birds sing about rain in the early morning light of spring".split()


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def odd_texts() -> list[str | None]:
    edited = [" ".join(BASE[:k] + ["changed"] + BASE[k + 1 :]) for k in range(0, 20, 3)]
    return [None, "", "   \n\t", "...!?", "one", "One", "Été à Noël", " ".join(BASE), " ".join(BASE).upper(), *edited,
            " ".join(BASE * 400), "<|endoftext|> Released under the MIT License. mit license", "x" * 5000,
            "Licensed under the Apache License, Version 2.0; GNU General Public License", "a\x1cb c  d"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", "x", k) for k, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[7], (None, "no id here", None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def library_ids(path: str):
    """The tokenizer's own ids of a whole text, as little-endian 32-bit numbers."""
    tokenizer = Tokenizer.from_file(path)
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=150, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("abcé'sT 12\n\t\r\x1c\x85 ́!<|>.漢"), max_size=40))
def test_encoding_by_word_equals_encoding_the_whole_text(name, text):
    path = tokenizer_file(name)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    assert np.frombuffer(id_encoder(path)(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=150, deadline=None)
@given(parts=st.lists(st.sampled_from(["<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "<|", " ", "\n ", "a", "B's", "é", "|>"]), max_size=9))
def test_control_strings_get_the_ids_that_the_tokenizer_gives_them(name, parts):
    path, text = tokenizer_file(name), "".join(parts)
    plain = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(id_encoder(path, control_ids=True)(text), "<u4").tolist() == plain


@given(st.lists(st.integers(0, 70000), max_size=1500))
@settings(max_examples=30, deadline=None)
def test_wavelet_matrix_answers_like_the_list(ids):
    matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(np.array(ids, np.uint32)).to_bytes())
    assert matrix.to_array().tolist() == ids
    for at in range(0, len(ids), 97):
        token = ids[at]
        assert matrix[at] == token
        assert matrix.count(token, at) == ids[:at].count(token)
        assert matrix.find(token, ids[:at].count(token)) == at
    assert matrix.count(1 << 20) == 0


def test_token_archive_keeps_order_and_ids(docs, empty):
    path = tokenizer_file("word_bpe_49k.json")
    rows = wavelet.token_archive(docs, path).orderBy("start").collect()
    encode, at = library_ids(path), 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda x: (x is not None, x))
    for row in rows:
        ids = encode(texts[row.doc_id]) + b"\x01\0\0\0"
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids) // 4, zlib.crc32(ids))
        at += row.n_tokens
    assert wavelet.token_archive(empty, path).count() == 0


def test_packing_places_every_token_once(docs, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = packing.packed_documents(docs.where("doc_id IS NOT NULL").distinct(), path, 256).collect()
    encode = library_ids(path)
    used: dict[int, list] = {}
    for doc, text in enumerate(odd_texts()):
        ids, pieces = encode(text) + b"\0\0\0\0", sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert b"".join(ids[4 * r.start : 4 * (r.start + r.length)] for r in pieces) == ids
        assert all(r.length == 256 for r in pieces[1:])
        assert all(zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)]) == r.ids_crc32 for r in pieces)
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert packing.packed_documents(empty, path).count() == 0


def test_packed_ids_join_to_the_training_sequences(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    texts = ["a <|endoftext|> b", None, "one two three " * 90, "four", "four"]
    packed = packing.packed_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING"), path, 64, keep_ids=True).cache()
    whole = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    tokenizer = Tokenizer.from_file(path)
    for doc, text in enumerate(texts):
        pieces = sorted((r for r in packed.collect() if r.doc_id == doc), key=lambda r: r.piece)
        placed = b"".join(whole[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] for r in pieces)
        assert np.frombuffer(placed, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert max(map(len, whole.values())) <= 4 * 64


def test_sum_of_squares_comes_close_to_the_least_number_of_sequences():
    sizes = np.random.default_rng(1).integers(1, 1000, 5000)
    bins, _ = packing.sum_of_squares(sizes, 2048)
    assert bins.max() + 1 <= 1.01 * sizes.sum() / 2048 + 1


def linked_groups(texts: dict) -> tuple[dict, dict]:
    """Word pairs of each document, and the smallest doc_id that its links reach, by comparing all pairs."""
    sets = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[doc] = {*zip(words, words[1:])} or ({tuple(words)} if words else set())
    least = {k: k for k in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    return sets, least


def test_near_duplicates_equal_brute_force(docs, empty):
    found = minhash.near_duplicates(docs, 2).collect()
    sets, least = linked_groups({r.doc_id: r.text for r in docs.where("doc_id IS NOT NULL").collect()})
    assert len(found) == docs.count()
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), least[row.doc_id], least[row.doc_id] == row.doc_id)
    assert minhash.near_duplicates(empty, 2).count() == 0
    kept = minhash.without_near_copies(docs, 2)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted({*least.values()})


def test_a_chain_of_near_copies_is_one_group(spark):
    words = [f"w{k}" for k in range(200)]
    texts = []
    for step in range(12):  # each changes a few words more; the first and last are far apart
        texts.append(" ".join(f"c{k}" if k < 8 * step else w for k, w in enumerate(words)))
    rows = minhash.near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id BIGINT, text STRING"), 2).collect()
    assert {r.component_id for r in rows} == {0}


@pytest.mark.parametrize("bridge", [False, True])
def test_related_groups_join_only_through_links(spark, bridge):
    """Three groups of near copies whose originals share about 0.7 of their pairs; a bridge lies between two of them."""
    pick, base = random.Random(6), [f"w{k}" for k in range(240)]
    change = lambda words, at, name: [f"{name}{k}" if at <= k < at + 40 else w for k, w in enumerate(words)]
    originals = [base, change(base, 0, "a"), change(base, 90, "b")]
    texts = [" ".join(f"x{pick.random()}" if k == spot else w for k, w in enumerate(words)) for words in originals for spot in pick.sample(range(240), 12)]
    texts += [" ".join(change(base, 0, "a")[:20] + base[20:])] * bridge
    _, least = linked_groups(dict(enumerate(texts)))
    found = minhash.near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id BIGINT, text STRING"), 2).collect()
    assert {r.doc_id: r.component_id for r in found} == least
    assert len({*least.values()}) == 3 - bridge


def test_contamination_equals_brute_force(spark, docs, empty):
    items = spark.createDataFrame(
        [(10, " ".join(BASE)), (2, "Mit, License"), (3, None), (4, "?"), (None, "one"), (5, " ".join(BASE[3:18])), (5, "one")], "item_id BIGINT, text STRING"
    )
    windows: dict[tuple, set] = {}
    for item in items.where("item_id IS NOT NULL").collect():
        words = tuple(WORD.findall(lowered(item.text)))
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(words[k : k + size], set()).add(str(item.item_id))
    texts = {r.doc_id: r.text for r in docs.collect()}
    passes = decontamination.with_passages(docs, items, block_words=5)
    assert passes._jdf.queryExecution().analyzed().toString().count("match(") == 1  # earlier passes are written
    for block in (decontamination.AUTOMATON_WORDS, 5):
        for row in decontamination.with_passages(docs, items, block_words=block).collect():
            words, hit, names = tuple(WORD.findall(lowered(texts[row.doc_id]))), set(), set()
            for window, owners in windows.items():
                for k in range(len(words) - len(window) + 1):
                    if words[k : k + len(window)] == window:
                        hit |= {*range(k, k + len(window))}
                        names |= owners
            assert row.passages.n_words == len(words)
            assert {k for s in row.passages.spans for k in range(s.start, s.stop)} == hit
            assert row.passages["items"] == sorted(names)
    assert decontamination.without_contaminated(docs, items).columns == docs.columns
    assert decontamination.contamination(empty, items).count() == 0
    assert decontamination.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
    cut = decontamination.without_passages(spark.createDataFrame([(1, f"Before it. {' '.join(BASE)} After!")], "doc_id BIGINT, text STRING"), items)
    assert cut.first().text == "Before it. After!"


def test_licences_equal_brute_force(docs, empty):
    for row in licences.scan_licences(docs).collect():
        text = next(r.text for r in docs.collect() if r.doc_id == row.doc_id)
        words, places, labels = WORD.findall(lowered(text)), [], set()
        for phrase, label in licences.PHRASES.items():
            phrase = phrase.split()
            here = [k for k in range(len(words)) if words[k : k + len(phrase)] == phrase]
            places += here
            labels |= {label} if here else set()
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(places, default=None), max(places, default=None))
        assert row.base_labels == ",".join(sorted(labels)) and 0 <= row.score <= 1
        assert labels <= {*row.labels.split(",")} | {""}
    assert licences.scan_licences(empty).count() == 0


def test_languages_of_unseen_documents(spark, sf001, docs, empty):
    path = tokenizer_file("piece_bpe_32k.model")
    rows = language.predicted_languages(spark.read.parquet(f"{sf001}/documents.parquet"), path)
    labels = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    unseen = rows.where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in unseen]) > 0.97
    found = {r.doc_id: r for r in language.predicted_languages(docs, path).collect()}
    assert [found[k].lang_pred for k in range(5)] == ["und"] * 4 + ["en"]
    assert language.in_known_language(docs, path).columns == docs.columns
    unlabelled = language.in_known_language(docs.withColumn("lang", F.lit(None).cast("string")), path)
    assert unlabelled.count() == docs.where(F.col("text").rlike("[a-zA-Z]")).count() > 0
    assert language.predicted_languages(empty, path).count() == 0


def test_forward_sum_equals_all_segmentations():
    pieces = ["a", "ab", "b", "ba", "c"]
    logp = np.log(np.array([[0.3], [0.2], [0.2], [0.1], [0.2], [1e-7], [1e-300]]))
    model = language.PieceModel(["x"], pieces, logp, np.zeros(1))

    def total(word: str) -> float:
        return 1.0 if not word else sum(np.exp(logp[k, 0]) * total(word[len(p) :]) for k, p in enumerate(pieces) if word.startswith(p))

    assert np.allclose(np.exp(model.scores(["abab", "c", "bac"])[:, 0]), [total("abab"), total("c"), total("bac")])

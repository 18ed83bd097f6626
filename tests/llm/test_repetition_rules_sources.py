"""Repeated stretches, quality rules and source differences, against brute force on small built rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from deliverylens.llm import language
from deliverylens.llm.divergence import source_differences
from deliverylens.llm.recompression import Grammar
from deliverylens.llm.repetition import repeated_stretches, repetition_report, runs_of
from deliverylens.llm.rules import STOP_WORDS, judged, rule_verdicts

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, runs STRING, n BIGINT, words STRING"  # the last three clash with inner names
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    pick = random.Random(5)
    texts = [None, "", " \n\t\v\f\r ", "one", "a a a a a", "a a a a a a", "a\x1cb a\x1cb é\xa0x", "the " * 5000, "\n".join(["the same line of eight words again here"] * 9)]
    for _ in range(60):
        words: list[str] = []
        while len(words) < pick.randint(5, 90):
            block = [pick.choice(["the", "of", "Été", "b#", "c,"][: pick.randint(1, 5)]) for _ in range(pick.randint(1, 9))]
            words += block * pick.randint(1, 6)
        texts.append("".join(w + pick.choice([" ", " ", " ", "\n", "  "]) for w in words))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, [None, "en", "fr"][k % 3], ["x", None, "y", "", "Ab"][k % 5], "r", k, "w") for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[12], (None, "no id here", None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def period_of(words) -> int:
    return next(q for q in range(1, len(words) + 1) if words[q:] == words[: len(words) - q])


def runs_by_hand(words) -> list[tuple[int, int, int]]:
    runs = []
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            if length >= max(6, 4 * q) and period_of(words[at : at + length]) == q:
                runs.append((at, length, q))
            at = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_grammar_extends_like_comparing_word_by_word():
    pick = random.Random(2)
    for symbols in (1, 2, 5):
        text = np.array([pick.randrange(symbols) for _ in range(150)] * 2 + [9])
        a, b = np.array([(a, b) for a in range(0, 300, 7) for b in range(301) if a != b]).T
        expected = [next(k for k in range(302) if text[x + k] != text[y + k]) for x, y in zip(a, b)]
        assert Grammar(text).common_extension(a, b).tolist() == expected


def test_runs_equal_brute_force_also_beside_other_texts():
    texts = [(t or "").encode().split() for t in made_up_texts() if len(t or "") < 5000]
    assert [[tuple(r) for r in found.tolist()] for found in runs_of(texts)] == [runs_by_hand(words) for words in texts]
    assert runs_of([]) == [] or not len(runs_of([])[0])


def test_repetition_report_holds_all_runs_and_the_collapsed_text(docs, empty):
    found = Counter(repetition_report(docs).collect())
    expected = Counter()
    for row in docs.collect():
        words = (row.text or "").encode().split()
        runs = runs_by_hand(words) if len(words) < 1000 else [(0, len(words), 1)]
        kept = [w for k, w in enumerate(words) if not any(s + q <= k < s + n for s, n, q in runs)]
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        lines = "".join("%d,%d,%d\n" % r for r in runs)
        exponent = 1000 * best[1] // best[2] if runs else None
        expected[row.doc_id, len(runs), *best, exponent, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(b" ".join(kept)).hexdigest()] += 1
    assert {tuple(row): n for row, n in found.items()} == dict(expected)
    assert repetition_report(empty).count() == 0 == repeated_stretches(empty).count()


def test_rules_measure_like_brute_force(docs, empty):
    expected = Counter()
    for row in docs.collect():
        text = row.text or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        base = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected[row.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), base] += 1
    assert Counter(tuple(row)[:7] for row in rule_verdicts(docs).collect()) == expected
    assert rule_verdicts(empty).count() == 0


def test_each_rule_rejects_what_it_is_for_and_prose_stays(spark):
    other = [f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60)]
    prose = [w for pair in zip(other, STOP_WORDS) for w in pair]
    texts = {
        "": " ".join(prose), "few_words": "the few words of a note", "symbols": " ".join(w + "#" * (k % 4 == 0) for k, w in enumerate(prose)),
        "stop_words": " ".join(other), "word_length": " ".join(w * 4 for w in prose),
        "repeated_lines": "\n".join(["the end of it", *prose[:30]] + ["the end of it", "is a"] * 30),
    }
    found = {r.text: r for r in judged(spark.createDataFrame([*texts.items()], "doc_id STRING, text STRING")).withColumnRenamed("doc_id", "text").collect()}
    for name, row in found.items():
        assert (name in row.failed) == bool(name), (name, row.failed)
        assert row.kept == (not row.failed)
    assert found[""].kept and not found["stop_words"].base_failed


def differences_by_hand(rows) -> list[tuple]:
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for row in rows:
        words = term.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), row.text or ""))
        counts[row.lang or "", row.source or ""].update(words)
        holding[row.lang or ""].update(set(words))
    out, differ = [], lambda p, q: (p - q) ** 2 // q
    for lang in holding.keys() | {lang for lang, _ in counts}:
        kept = [w for w, n in holding[lang].items() if n >= 3]
        share = lambda c: {w: 1 + 10**9 * (c[w] + 1) // (sum(c[v] for v in kept) + len(kept)) for w in kept}
        own = {source: share(c) for (of, source), c in counts.items() if of == lang}
        everyone = share(sum((c for (of, _), c in counts.items() if of == lang), Counter()))
        for source, p in own.items():
            pairs = [(sum(differ(p[w], q[w]) for w in kept), other) for other, q in own.items() if other != source]
            terms = [(differ(p[w], everyone[w]), w) for w in kept if counts[lang, source][w] and p[w] > everyone[w]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 200)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:most]
                out += [(lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(ranked)]
    return sorted(out)


def test_source_differences_equal_brute_force(spark, docs, empty):
    assert sorted(map(tuple, source_differences(docs).collect())) == differences_by_hand(docs.collect())
    assert source_differences(empty).count() == 0


def test_more_distinctive_terms_than_are_reported(spark):
    """Terms with equal values are ranked by their letters, also where the limit cuts."""
    letters = [chr(97 + k // 26) + chr(97 + k % 26) for k in range(500)]
    rows = [(k, " ".join(letters[:400] if k % 2 else letters[300:]), "en", str(k % 2), "", 0, "") for k in range(8)] + [(9, None, "xx", "a", "", 0, ""), (10, "1 2", "xx", "b", "", 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(map(tuple, source_differences(docs).collect()))
    assert found == differences_by_hand(docs.collect())
    assert sum(r[2] == "term" and r[1] == "1" for r in found) == 200
    assert [r[3:] for r in found if r[0] == "xx"] == [("b", 0, 1), ("a", 0, 1)]


def test_word_scores_sum_all_segmentations():
    pieces = ["a", "ab", "abcdefgh", "b", "c", "cab", "def"]
    p = np.random.default_rng(3).uniform(0.01, 0.3, (len(pieces) + 1, 2))
    model = language.PieceModel(["x", "y"], pieces, np.log(p), np.zeros(2))

    def total(word: str) -> np.ndarray:
        ahead = [np.ones(2)]
        for end in range(1, len(word) + 1):
            ways = [ahead[end - len(q)] * p[k] for k, q in enumerate(pieces) if word[:end].endswith(q)]
            ways += [ahead[-1] * p[-1]] if word[end - 1] not in pieces else []
            ahead.append(sum(ways, np.zeros(2)))
        return np.log(ahead[-1])

    words = ["a", "ab", "cab", "abcdefgh", "zzdefz", "cabcabz" * 6, "漢字ab", "é"]
    assert np.allclose(model.scores(words), [total(w) for w in words])
    # Beyond the range of floating-point numbers, a long word still scores like its parts.
    assert np.allclose(model.scores(["z" * 5000])[0], 5000 * np.log(p[-1]))

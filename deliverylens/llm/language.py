"""Language identification by unigram pieces, summed over all ways to segment a word."""

from __future__ import annotations

import math
import re
import uuid
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_slices, per_worker, saved, size_slices

_WORD = re.compile(r"[^\W\d_]+")

#: Labelled documents from which each language's pieces are learned, on average.
TRAINING_DOCUMENTS = 2_000
#: Passes that improve the piece probabilities, and letters of a stretch of a long word that is learned from.
PASSES, STRETCH = 3, 32
#: Distinct words whose scores a Python worker keeps, and bytes of text scored at a time.
KEPT_WORDS, SLICE_BYTES = 500_000, 4_000_000
#: Places in words that are computed at a time, and letters between two changes of scale.
PLACES, SCALED = 200_000, 16
#: An odd number that spreads letters over 64 bits.
HASH = np.uint64(0x9E3779B97F4A7C15)


def vocabulary_pieces(path: str) -> list[str]:
    """Lower-cased letter pieces of a public sentencepiece vocabulary."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(k).lstrip("▁").lower() for k in range(model.get_piece_size()))
    return sorted({p for p in pieces if p.isalpha()})


class PieceModel:
    """Log probabilities of pieces by language, with the sum over segmentations."""

    def __init__(self, languages: list[str], pieces: list[str], logp: np.ndarray, priors: np.ndarray):
        self.languages, self.logp, self.priors = languages, logp, priors
        self.parts = (languages, pieces, logp, priors)  # what workers build it from again
        self.p, self.longest = np.exp(logp), max(map(len, pieces), default=1)
        self.ends = _endings(pieces, self.longest)

    def _steps(self, words: list[str]) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """All pieces in the words, by end: end, length, the words that have one there, and which.

        Letters are hashed from each end backwards, as long as pieces end in them.
        """
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        lengths = np.array([*map(len, words)])
        w = np.repeat(np.arange(len(words)), lengths)
        end = np.arange(1, len(letters) + 1) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        at, hashed, found = np.arange(len(letters)), np.zeros(len(letters), np.uint64), []
        for size, (keys, pieces) in enumerate(self.ends, 1):
            hashed = (hashed + letters[at - size + 1]) * HASH
            place = np.minimum(np.searchsorted(keys, hashed), len(keys) - 1)
            known = keys[place] == hashed
            piece = np.where(known, pieces[place], -1)
            if size == 1:
                piece[piece < 0] = len(self.logp) - 1  # an unknown letter is a piece as likely in every language
            here = np.flatnonzero(piece >= 0)
            found.append((end[at[here]] * (self.longest + 1) + size, w[at[here]], piece[here]))
            longer = known & (end[at] > size)
            at, hashed = at[longer], hashed[longer]
        place, w, piece = map(np.concatenate, zip(*found))
        order = np.argsort(place, kind="stable")
        place, w, piece = place[order], w[order], piece[order]
        cuts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        return [(*divmod(int(place[at]), self.longest + 1), w[at:to], piece[at:to]) for at, to in zip(cuts, [*cuts[1:], len(place)])]

    def scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, summed over all its segmentations."""
        out = np.zeros((len(words), self.p.shape[1]))
        for chosen, same, lengths in _chunks(words):
            ahead = np.zeros((lengths[-1] + 1, len(same), self.p.shape[1]))
            ahead[0], scale, scaled = 1, np.zeros(ahead.shape[1:]), 0
            for end, size, w, piece in self._steps(same):
                if end > scaled + SCALED:  # keep what later pieces can start from within the range of numbers
                    scaled = end - 1
                    most = np.where(ahead[scaled] > 0, ahead[scaled], 1)
                    ahead[max(0, end - self.longest) : end] /= most
                    scale += np.log(most)
                ahead[end, w] += ahead[end - size, w] * self.p[piece]
            out[chosen] = np.log(ahead[lengths, np.arange(len(same))]) + scale
        return out

    def expected(self, words: list[str], counts: np.ndarray, language: int) -> np.ndarray:
        """Expected number of times each piece is used for the counted words of a language.

        Words of more than STRETCH letters are learned from in stretches.
        """
        cut = [(word[at : at + STRETCH], n) for word, n in zip(words, counts) for at in range(0, len(word), STRETCH)]
        used, p = np.zeros(len(self.p)), self.p[:, language]
        times = np.array([n for _, n in cut], float)
        for chosen, same, lengths in _chunks([part for part, _ in cut]):
            steps, every = self._steps(same), np.arange(len(same))
            ahead = np.zeros((lengths[-1] + 1, len(same)))
            back = np.zeros_like(ahead)
            ahead[0] = back[lengths, every] = 1
            for end, size, w, piece in steps:
                ahead[end, w] += ahead[end - size, w] * p[piece]
            share = times[chosen] / ahead[lengths, every]
            for end, size, w, piece in reversed(steps):
                later = back[end, w] * p[piece]
                back[end - size, w] += later
                used += np.bincount(piece, ahead[end - size, w] * later * share[w], len(used))
        return used


def _endings(pieces: list[str], longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length, sorted hashes of the letters in which pieces end, and the piece that they are, or -1."""
    known: list[dict[int, int]] = [{0: -1} for _ in range(longest)]
    for k, piece in enumerate(pieces):
        hashed = 0
        for size, letter in enumerate(reversed(piece)):
            hashed = (hashed + ord(letter)) * int(HASH) % 2**64
            known[size].setdefault(hashed, -1)
        known[len(piece) - 1][hashed] = k
    tables = [(np.array([*t.keys()], np.uint64), np.array([*t.values()], np.int64)) for t in known]
    return [(keys[order], values[order]) for keys, values in tables for order in [np.argsort(keys)]]


def _chunks(words: list[str]):
    """Places, words and lengths of words of about equal length, shortest first."""
    lengths = np.array([len(w) for w in words], np.int64)
    order = np.argsort(lengths, kind="stable")
    while len(order):
        n = max(1, int(np.searchsorted(lengths[order] * np.arange(1, len(order) + 1), PLACES, "right")))
        now, order = order[:n], order[n:]
        yield now, [words[k] for k in now], lengths[now]


def letter_words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def train(docs: DataFrame, vocabulary: str, documents: int = TRAINING_DOCUMENTS) -> PieceModel:
    """Learn piece probabilities from labelled ``docs`` (doc_id, text, lang).

    Rows without lang or text are ignored.  About ``documents`` rows of each
    language are used, chosen by a hash of doc_id, or all if there are fewer.
    Words are counted on Spark; each pass sums expected piece counts there.
    """
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r.lang: r.n for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages, pieces = sorted(sizes), vocabulary_pieces(vocabulary)
    start = np.zeros((len(pieces) + 1, max(1, len(languages))))
    start[:] = -np.array([len(p) for p in pieces] + [1])[:, None] * math.log(40.0)
    start[-1] = -math.log(1e7)
    total = sum(sizes.values())
    model = PieceModel(languages, pieces, start, np.log([sizes[x] / total for x in languages] or [1.0]))
    if not languages:
        return model
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, documents / sizes[lang]))])
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def make_words():
        def words(batch: pa.RecordBatch) -> pa.RecordBatch:
            found: dict[tuple[str, str], int] = {}
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                for word in letter_words(text.as_py()):
                    found[lang, word] = found.get((lang, word), 0) + 1
            return pa.RecordBatch.from_arrays([pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.string()), pa.array(found.values(), pa.int64())], ["lang", "word", "n"])

        return words

    counts = map_slices(chosen.select("text", "lang"), make_words, "lang STRING, word STRING, n BIGINT")
    counts = saved(counts.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    for _ in range(PASSES):
        shared = docs.sparkSession.sparkContext.broadcast(model.parts)

        def make_uses(shared=shared):
            model = PieceModel(*shared.value)

            def uses(batch: pa.RecordBatch) -> pa.RecordBatch:
                langs = np.array(batch.column(0).to_pylist(), object)
                rows = [np.empty((3, 0))]
                for k, lang in enumerate(model.languages):
                    here = np.flatnonzero(langs == lang)
                    used = model.expected(batch.column(1).take(pa.array(here)).to_pylist(), batch.column(2).to_numpy()[here], k)
                    some = np.flatnonzero(used)
                    rows.append(np.stack([np.full(len(some), k), some, used[some]]))
                k, piece, n = np.concatenate(rows, 1)
                return pa.RecordBatch.from_arrays([pa.array(k.astype(np.int64)), pa.array(piece.astype(np.int64)), pa.array(n)], ["k", "piece", "n"])

            return uses

        used = np.zeros((len(pieces) + 1, len(languages)))
        # At most one number for each piece and language, whatever the size of the corpus.
        for row in map_slices(counts, make_uses, "k BIGINT, piece BIGINT, n DOUBLE", 20_000).groupBy("k", "piece").agg(F.sum("n").alias("n")).collect():
            used[row.piece, row.k] = row.n
        used = used[:-1] + 0.01
        logp = np.vstack([np.log(used / used.sum(0)), start[-1:]])
        model = PieceModel(languages, pieces, logp, model.priors)
    return model


def with_language(docs: DataFrame, model: PieceModel, name: str = "language") -> DataFrame:
    """``docs`` with a column ``name`` of lang_pred and score (its probability, 0 to 1).

    A text that is null or has no letter gets ``und`` and 0.  Only the text counts.
    Of equally likely languages the first by name is chosen.
    """
    shared, key = docs.sparkSession.sparkContext.broadcast(model.parts), ("word scores", uuid.uuid4().hex)

    def totals(model: PieceModel, kept: dict, texts: list[list[str]]) -> np.ndarray:
        """Summed scores of each text's words; those not kept yet are scored together."""
        words, owner = [*chain.from_iterable(texts)], np.repeat(np.arange(len(texts)), [*map(len, texts)])
        total = np.tile(model.priors, (len(texts), 1))
        for at in range(0, len(words), KEPT_WORDS):
            part = words[at : at + KEPT_WORDS]
            if len(kept["at"]) > KEPT_WORDS:
                kept["at"].clear()
            if new := [*set(part).difference(kept["at"])]:
                first = len(kept["at"])
                kept["scores"][first : first + len(new)] = model.scores(new)
                kept["at"].update(zip(new, range(first, first + len(new))))
            found = kept["scores"][np.fromiter(map(kept["at"].__getitem__, part), np.int64, len(part))]
            for k in range(total.shape[1]):
                total[:, k] += np.bincount(owner[at : at + KEPT_WORDS], found[:, k], len(texts))
        return total

    def predict(texts: pa.Array) -> pa.Array:
        model, kept = per_worker(key, lambda: (PieceModel(*shared.value), {"at": {}, "scores": np.empty((2 * KEPT_WORDS, len(shared.value[0])))}))
        out = []
        for part in size_slices(texts, SLICE_BYTES):
            words = [letter_words(text.as_py()) for text in part]
            for total, own in zip(totals(model, kept, words) if model.languages else words, words):
                if not model.languages or not any(map(str.isalpha, own)):
                    out.append({"lang_pred": "und", "score": 0.0})
                    continue
                best = int(total.argmax())
                out.append({"lang_pred": model.languages[best], "score": float(1 / np.exp(total - total[best]).sum())})
        return pa.array(out, pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]))

    return docs.withColumn(name, F.arrow_udf(predict, "lang_pred STRING, score DOUBLE")("text"))


def held_out() -> F.col:
    """Every fifth document by a checksum of its id; none of them is learned from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def predicted_languages(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document, learned from those not held out."""
    docs = docs.select("doc_id", "text", "lang")
    model = train(docs.where(~held_out()), vocabulary)
    found = with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "language.lang_pred", "language.score")


def in_known_language(docs: DataFrame, vocabulary: str, least_score: float = 0.5) -> DataFrame:
    """``docs`` whose language is recognised; texts without letters or without a likely language go.

    Where no document tells its language there is none to recognise, and all texts with letters stay.
    """
    model = train(docs.where(~held_out()), vocabulary)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    name = f"language_{uuid.uuid4().hex}"
    kept = with_language(docs, model, name).where((F.col(f"{name}.lang_pred") != "und") & (F.col(f"{name}.score") >= least_score))
    return kept.select(*docs.columns)

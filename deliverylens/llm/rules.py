"""Quality rules for texts: a table of thresholds compiled into one Spark projection.

Everything runs as DataFrame functions; texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Fails a text whose ``part`` lies below ``least`` or above ``most`` per hundred of ``whole``.

    Without ``whole`` the bounds hold for ``part`` itself.
    """

    name: str
    part: str
    whole: str | None = None
    least: int | None = None
    most: int | None = None

    def fails(self) -> Column:
        part, whole = (F.col(self.part), F.lit(1)) if self.whole is None else (100 * F.col(self.part), F.col(self.whole))
        bounds = [part < self.least * whole] * (self.least is not None) + [part > self.most * whole] * (self.most is not None)
        return reduce(or_, bounds)


#: These two decide base_failed.
BASE_RULES = (
    Rule("few_words", "n_words", least=20),
    Rule("repeated_words", "n_repeat_words", "n_words", most=30),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", least=300, most=1000),
    Rule("symbols", "n_symbols", "n_words", most=10),
    Rule("stop_words", "n_stop_words", "n_words", least=5),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=40),
)

#: Frequent function words of English, German, French and Spanish; running prose in one of them is full of these.
STOP_WORDS = (
    "the of and to a in is that it was for on with as by be this are at from "
    "der die und in den von das zu mit sich für des nicht auf ist im dem ein eine als "
    "de la le et les des en du un une que pour est qui dans par sur pas au avec "
    "de la que el en y las los se del un no con por una para su es al lo"
).split()

SPACE, SYMBOL, WINDOW = r"[\x20\x09-\x0D]+", r"[#*$%&|<>]", 8


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, also where ``use`` looks it up for each element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _covered(starts: Column) -> Column:
    """Number of places in the windows that begin at the sorted ``starts``."""
    none = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
    step = lambda seen, at: F.struct(at.alias("last"), (seen["n"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("n"))
    return F.aggregate(starts, none, step, lambda seen: seen["n"])


def _repeated(words: Column, hashes: Column) -> Column:
    """Number of words in windows that occur more than once; windows with equal hashes are compared word by word."""
    windows = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("hash"), F.slice(words, at + 1, WINDOW).alias("words"), at.alias("at"))))
    same = lambda a, b: F.coalesce((a["hash"] == b["hash"]) & (a["words"] == b["words"]), F.lit(False))
    again = lambda ordered: F.filter(ordered, lambda w, k: same(w, F.get(ordered, k - 1)) | same(w, F.get(ordered, k + 1)))
    return _covered(F.array_sort(F.transform(let(windows, again), lambda w: w["at"])))


def repeated_words(words: Column) -> Column:
    """Number of words in windows of 8 words that occur at least twice, the first time included.

    Windows may overlap.  Their hashes are counted first; only where one occurs
    twice, all windows are sorted and neighbours compared, so the count is exact.
    """
    hash_at = lambda numbers, at: F.xxhash64(*(F.get(numbers, at + k) for k in range(WINDOW)))
    hashes = let(F.transform(words, lambda w: F.xxhash64(w)), lambda numbers: F.transform(F.sequence(F.lit(0), F.size(numbers) - WINDOW), lambda at: hash_at(numbers, at)))
    count = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _repeated(words, h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, count).otherwise(0)


def with_measures(docs: DataFrame) -> DataFrame:
    """doc_id and what RULES compare, for every row of ``docs`` (doc_id, text); a null text is empty."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL)).alias("n_symbols"),
    )
    plain = lambda w: F.lower(F.regexp_replace(w, r"[.,;:!?]+$", ""))
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("words"), repeated_words),
        "n_stop_words": F.size(F.filter("words", lambda w: plain(w).isin(*dict.fromkeys(STOP_WORDS)))),
    }
    return split.select("doc_id", *(m.cast("long").alias(name) for name, m in measures.items()))


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures of every row of ``docs`` (doc_id, text), and which rules it fails.

    Returns doc_id, the measures, failed (names of the rules failed, in the
    table's order), base_failed (a rule of BASE_RULES is among them) and kept
    (none failed).  Every row gives one row, repeated rows and null ids too.
    Texts that are null or hold no word have no words or lines and fail
    ``few_words``.  Other columns of ``docs`` are not looked at.
    """
    failed = F.array_compact(F.array(*(F.when(rule.fails(), F.lit(rule.name)) for rule in rules)))
    found = with_measures(docs).select("*", failed.alias("failed"))
    return found.select("*", reduce(or_, (r.fails() for r in BASE_RULES)).alias("base_failed"), (F.size("failed") == 0).alias("kept"))


def rule_verdicts(docs: DataFrame) -> DataFrame:
    """The verdict on every document by all rules, with what they measured."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged(docs).select(*columns, (~F.col("base_failed") & F.col("kept")).alias("kept"), F.array_join("failed", ",").alias("failed"))

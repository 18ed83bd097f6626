"""How far the word frequencies of a language's sources differ, by run-length encoded columns.

Each source of a language has a column: its count of every term.  Terms with
equal counts in all sources are put side by side, so that columns become few
runs.  Two sources are compared run by run, and a run's difference counts as
often as it has terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import saved

#: A term counts if at least so many documents of its language hold it.
LEAST_DOCUMENTS = 3
#: Probabilities are whole numbers of this part.
UNIT = 1_000_000_000
#: Terms reported for each source.
TOP_TERMS = 200
#: Different terms that a task counts before it passes them on.
KEPT_TERMS = 400_000
#: Rows of the ordered vocabulary, as a power of 2, that one task compares at a time.
BLOCK_BITS = 14

#: Keeps letters, as every character beyond ASCII counts, in lower case; the rest becomes spaces.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents with it).

    Null lang, source and text count as ''.  The term '' stands once in each
    document, so that a source without terms occurs too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (total, docs) in held.items():
                terms = pa.array(docs.keys(), pa.binary()).cast(pa.string())
                same = lambda value: pa.array([value] * len(docs), pa.string())
                n = pa.array([total[t] for t in docs], pa.int64())
                yield pa.RecordBatch.from_arrays([same(lang), same(source), terms, n, pa.array(docs.values(), pa.int64())], ["lang", "source", "term", "n", "docs"])
            held.clear()

        for batch in batches:
            for text, lang, source in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                total, docs = held.setdefault((lang or "", source or ""), (Counter(), Counter()))
                terms = (text.as_py() or b"").translate(LETTERS).split()
                total.update(terms)
                docs.update({b"", *terms})
            if sum(len(docs) for _, docs in held.values()) > KEPT_TERMS:
                yield from rows()
        yield from rows()

    found = docs.select("text", "lang", "source").mapInArrow(count, "lang STRING, source STRING, term STRING, n BIGINT, docs BIGINT")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def probability(n: Column, total: Column, terms: Column) -> Column:
    """Share of a term with count ``n``, one added to each count, in whole parts of UNIT and never 0."""
    return F.lit(1) + F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)"), (total + terms).cast("decimal(20,0)"))


def difference(p, q):
    """(p - q)² / q, rounded down; below 2**63 as probabilities are at most UNIT + 1."""
    return (p - q) * (p - q) // q


def _runs(rows: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and values of the runs of one source, given its counts on some ``rows`` of the block; others count 0."""
    column = np.zeros(len(lengths), np.int64)
    column[rows] = counts
    first = np.flatnonzero(np.append(True, column[1:] != column[:-1]))
    return first, column[first]


def _compare_block(key: tuple, terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed differences of all pairs of sources over one block of the ordered vocabulary."""
    lengths = terms["length"].to_numpy()
    before = np.append(0, np.cumsum(lengths))  # terms before each row
    profile = terms["profile"].combine_chunks()
    ends = profile.offsets.to_numpy()
    row, cells = np.repeat(np.arange(len(lengths)), np.diff(ends)), profile.flatten()
    names = sources["source"].to_pylist()
    place = pa.compute.index_in(cells.field("source"), pa.array(names, pa.string())).to_numpy()
    counts = cells.field("n").to_numpy()
    order = np.argsort(place, kind="stable")
    cuts = np.searchsorted(place[order], np.arange(len(names) + 1))
    columns = []
    for k, (total, vocabulary) in enumerate(zip(sources["total"].to_pylist(), sources["vocabulary"].to_pylist())):
        own = order[cuts[k] : cuts[k + 1]]
        first, values = _runs(row[own], counts[own], lengths)
        different, same = np.unique(values, return_inverse=True)
        shares = np.array([1 + UNIT * (n + 1) // (total + vocabulary) for n in different.tolist()], np.int64)
        columns.append((first, shares[same]))
    found = []
    for a, (first_a, p) in enumerate(columns):
        for b, (first_b, q) in enumerate(columns[:a]):
            borders = np.union1d(first_a, first_b)
            here_p = p[np.searchsorted(first_a, borders, "right") - 1]
            here_q = q[np.searchsorted(first_b, borders, "right") - 1]
            run = np.diff(np.append(before[borders], before[-1]))
            found.append((names[a], names[b], int((difference(here_p, here_q) * run).sum())))
            found.append((names[b], names[a], int((difference(here_q, here_p) * run).sum())))
    source, item, value = zip(*found) if found else ((), (), ())
    return pa.table({"lang": pa.array([key[0].as_py()] * len(found), pa.string()), "source": pa.array(source, pa.string()), "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64())})


def source_differences(docs: DataFrame) -> DataFrame:
    """How far each source of a language is from the others, and by which terms it stands out.

    ``docs`` needs text, lang and source; null counts as ''.  A term is a run of
    letters or non-ASCII characters, A-Z lower-cased, that at least 3 documents
    of the language hold.  The difference from q to p is (p - q)² / q, rounded
    down, of smoothed probabilities in billionths.  Returns lang, source, part,
    item, value and rank (from 1; by value, largest first, then item):

    * part ``pair``: every other source of the language, with the difference
      summed over all its terms; 0 if it has none.
    * part ``term``: the 200 terms that set the source apart most, of those it
      uses more than the whole language does.

    The result grows with the square of a language's sources, so these must be
    few; terms, documents and the share of one source may be any number.
    """
    counts = saved(term_counts(docs))
    used = counts.where("term != ''")
    profile = F.sort_array(F.collect_list(F.when(F.col("n") > 0, F.struct("source", "n")))).alias("profile")
    terms = saved(used.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), profile).where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"))
    cells = terms.select("lang", "term", F.col("n").alias("lang_n"), F.explode("profile").alias("cell")).select("lang", "term", "lang_n", "cell.*")
    languages = terms.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("n").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.where("term = ''").select("lang", "source").join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
    sources = saved(sources.na.fill(0, ["vocabulary", "lang_total", "total"]))

    # Sorting by profile puts equal counts of one source after another side by side.
    alike = terms.groupBy("lang", "profile").agg(F.count("*").alias("length")).orderBy("lang", "profile")
    blocks = saved(alike.withColumn("block", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)))
    beside = blocks.select("lang", F.col("block").alias("beside")).distinct().join(sources, "lang").withColumnRenamed("lang", "of")
    compared = blocks.groupBy("lang", "block").cogroup(beside.groupBy("of", "beside")).applyInArrow(_compare_block, "lang STRING, source STRING, item STRING, value BIGINT")
    sums = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"])

    p = probability(F.col("n"), F.col("total"), F.col("vocabulary"))
    q = probability(F.col("lang_n"), F.col("lang_total"), F.col("vocabulary"))
    shares = cells.join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    best = shares.select("lang", "source", "item", F.expr("(p - q) * (p - q) DIV q").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    ranked_terms = best.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", rank).select(*columns("pair")).union(ranked_terms.select(*columns("term")))

"""How far the words of each source differ from the other sources of its language, and from the language as a whole.

Texts are tokenized as bytes: one translate table lowers A-Z and blanks every other ASCII byte, so that splitting
at blanks gives the terms.  Only summed counts of terms leave a task; all else works on occurring terms, and terms that
a source lacks enter as one number per pair of sources.  All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import checkpointed

LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
ONE = 1_000_000_000
HELD_TERMS = 200_000
COUNTS = "lang string, source string, term binary, n long, documents long"


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of every term by lang and source, and a row without a term for every lang and source."""
    def emit(groups):
        for (lang, source), (total, documents) in groups.items():
            terms = [None, *total]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), pa.array(terms, pa.binary()),
                 pa.array([0, *total.values()], pa.int64()), pa.array([0, *(documents[t] for t in total)], pa.int64())],
                names=["lang", "source", "term", "n", "documents"])

    def count(batches):
        groups, held = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                frequencies = Counter(text.translate(LETTERS).split())
                total, documents = groups[lang, source]
                held -= len(total)
                total.update(frequencies)
                documents.update(frequencies.keys())
                held += len(total)
                if held > HELD_TERMS:
                    yield from emit(groups)
                    groups.clear()
                    held = 0
        yield from emit(groups)
    known = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    found = docs.select(*known).withColumn("text", F.col("text").cast("binary")).mapInArrow(count, COUNTS)
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed probability of a term with ``n`` of ``total`` occurrences, in billionths, rounded down, plus one."""
    return F.call_function("div", (n + 1).cast("decimal(28,0)") * ONE, (total + terms).cast("decimal(38,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    """(p - q)² / q, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """lang, source, part, item, value, rank: divergences of every source of every language.

    Part ``pair`` has a row for each other source (item) of the language, part ``term`` the ``top_terms`` terms (item)
    that the source uses more than its language does.  Terms in fewer than ``least_documents`` documents of a language
    don't count.  Null texts, languages and sources are read as ''.  Repeated rows are documents of their own."""
    counts = checkpointed(term_counts(docs))
    of_term = Window.partitionBy("lang", "term")
    kept = checkpointed(
        counts.filter(F.col("term").isNotNull())
              .select("lang", "source", "term", "n", F.sum("documents").over(of_term).alias("documents"), F.sum("n").over(of_term).alias("lang_n"),
                      (F.min("source").over(of_term) == F.col("source")).cast("long").alias("is_first"))
              .filter(F.col("documents") >= least_documents).drop("documents"))
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.sum("is_first").alias("terms"))
    sources = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = checkpointed(counts.filter(F.col("term").isNull()).select("lang", "source")
                                .join(langs, "lang", "left").join(sources, ["lang", "source"], "left")
                                .na.fill(0, ["lang_total", "terms", "total"])
                                .withColumn("absent", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))))
    shares = (kept.join(groups, ["lang", "source"])
                  .select("lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), "absent",
                          share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_p")))
    return pair_divergence(groups, shares).unionByName(telling_terms(shares, top_terms))


def pair_divergence(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Divergence of each source from each other source of its language, summed over all kept terms.

    The sum starts as if both sources lacked all terms.  It is corrected for the terms of each source, of which only the
    number with each share matters, and for the terms that both have."""
    theirs = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    pairs = groups.join(theirs, "lang").filter(F.col("source") != F.col("item"))
    neither = divergence(F.col("absent"), F.col("item_absent"))
    levels = checkpointed(shares.groupBy("lang", "source", "p").count())
    own = (levels.join(pairs, ["lang", "source"])
                 .select("lang", "source", "item", (F.col("count") * (divergence(F.col("p"), F.col("item_absent")) - neither)).alias("value")))
    other = (levels.withColumnRenamed("source", "item").join(pairs, ["lang", "item"])
                   .select("lang", "source", "item", (F.col("count") * (divergence(F.col("absent"), F.col("p")) - neither)).alias("value")))
    p, q, p0, q0 = (F.col(c) for c in ("p", "q", "absent", "item_absent"))
    also = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("absent").alias("item_absent"))
    both = (shares.select("lang", "term", "source", "p", "absent").join(also, ["lang", "term"]).filter(F.col("source") != F.col("item"))
                  .select("lang", "source", "item", (divergence(p, q) - divergence(p, q0) - divergence(p0, q) + divergence(p0, q0)).alias("value")))
    start = pairs.select("lang", "source", "item", F.coalesce(F.col("terms") * neither, F.lit(0)).alias("value"))
    total = start.unionByName(own).unionByName(other).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return ranked(total, "pair")


def telling_terms(shares: DataFrame, top_terms: int) -> DataFrame:
    """The terms that raise a source's divergence from its language most, among those it uses more than the language does."""
    more = (shares.filter(F.col("p") > F.col("lang_p"))
                  .select("lang", "source", F.col("term").cast("string").alias("item"), divergence(F.col("p"), F.col("lang_p")).alias("value")))
    return ranked(more, "term").filter(F.col("rank") <= top_terms)


def ranked(rows: DataFrame, part: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"), place.alias("rank"))

"""Language identification by fusing several kinds of evidence.

The text gives a likelihood per language from letter trigrams. The markup's declared language, the address suffix and
the host give priors: hosts are compared with what their other pages look like, and a host with few pages leans on its
site, the site on its address suffix, and the suffix on the whole corpus. All priors are grouped sums of what the texts
alone suggest, so they grow with the corpus and cost one small shuffle each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.llm.store import corpus_table, free_name, row_key
from eventkiln.llm.texts import LOWER, blocks, frugal, utf8
from eventkiln.streaming.common import written

UNKNOWN = "und"
LEARNED = 3
"""Texts that must declare a language for it to be learned; rarer tags are believed where a text resembles no other language."""
LABELLED = 5_000
"""About the most texts of each language that the trigram model is learned from, chosen by hash."""
BINS = 1 << 12
TEMPER = 0.25
"""Neighbouring trigrams overlap, so each counts for less than a whole observation."""
STRENGTH = 5.0
"""Pages' worth of belief that a host takes over from its site, and so on upwards."""
MISTAGGED = 0.001
"""Chance that a text in an unknown language declares a known one; a short text alone cannot outweigh its tag."""
_LETTERS = np.zeros(256, np.int64)
_LETTERS[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = [*range(ord("a"), ord("z") + 1), *range(128, 256)]


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bin of the trigram that starts at each byte; ``BINS`` where there is none."""
    letters = _LETTERS[LOWER[data]]
    found = np.full(len(data), BINS, np.int64)
    if len(data) > 2:
        code = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
        found[:-2] = np.where(code > 0, (code * 0x9E3779B1 & 0xFFFFFFFF) >> 20, BINS)
    ends = offsets[1:][np.diff(offsets) > 0]
    found[ends - 1] = BINS
    found[np.maximum(ends - 2, 0)] = BINS
    return found


def learn_trigrams(labelled: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Log probability of every bin per language, and evenly spread for an unknown one.

    ``labelled(text, declared)`` is counted where it lies; only the sums reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BINS + 1), np.int64)
        for batch in batches:
            for k, language in enumerate(batch.column(1).to_pylist()):
                data, offsets = utf8(batch.column(0).slice(k, 1))
                counts[languages.index(language)] += np.bincount(_trigrams(data, offsets), minlength=BINS + 1)
        language, place = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (language, place, counts[language, place])], ["language", "bin", "n"])

    counts = np.ones((len(languages), BINS))
    for row in labelled.mapInArrow(frugal(run), "language long, bin long, n long").groupBy("language", "bin").agg(F.sum("n")).collect():
        if row[1] < BINS:
            counts[row[0], row[1]] += row[2]
    known = np.log(counts / counts.sum(1, keepdims=True))
    return np.vstack([known, np.full(BINS, -np.log(BINS))])


def _likelihoods(rows: DataFrame, model: np.ndarray) -> DataFrame:
    """Adds ``evidence``, the tempered log likelihood of the text per language, in place of ``text``."""
    table = np.hstack([model, np.zeros((len(model), 1))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, found = batch.column(batch.num_columns - 1), np.zeros((batch.num_rows, len(table)))
            for first, last in blocks(text):
                data, offsets = utf8(text.slice(first, last - first))
                filled = np.flatnonzero(np.diff(offsets))
                if len(filled):
                    bins = _trigrams(data, offsets)
                    found[first + filled] = np.array([np.add.reduceat(row[bins], offsets[filled]) for row in table]).T
            values = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel() * TEMPER), len(table)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], values], [*batch.schema.names[:-1], "evidence"])

    kept = rows.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return rows.select(*kept.columns, "text").mapInArrow(frugal(run), f"{schema}, evidence array<double>")


def _normalised(values: Column) -> Column:
    """Probabilities from log weights."""
    top = F.array_max(values)
    raised = F.transform(values, lambda x: F.exp(x - top))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def _sums(rows: DataFrame, keys: list[str], count: int, name: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.array(*[F.sum(F.col("alone")[k]) for k in range(count)]).alias(name))


def _leaning(own: Column, above: Column) -> Column:
    """Prior of a group from its own sums and the prior of the group above it."""
    total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(own, above, lambda n, p: (n + F.lit(STRENGTH) * p) / (total + F.lit(STRENGTH)))


def identify(rows: DataFrame) -> DataFrame:
    """``(id, declared, host, text_language, language, probability)`` for every row of ``rows(id, text, declared, host)``.

    The languages are those that enough rows declare, by a tag of two or three letters. ``language`` is ``und`` where
    the text resembles none of them and no tag says more, and null where no row declares a language at all; it may do so for its letters or its script, but never for
    being short: texts without letters take the language of the declared tag and their host. Null or malformed tags and
    null hosts add no evidence of their own.
    """
    declared = F.lower(F.regexp_extract(F.coalesce("declared", F.lit("")), r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1))
    rows = rows.withColumn("declared", F.when(~declared.isin("", UNKNOWN), declared)).withColumn("host", F.lower("host"))
    lettered = rows.where(F.col("declared").isNotNull() & F.col("text").rlike(r"\p{L}{3}"))
    counts = {r[0]: r[1] for r in lettered.groupBy("declared").agg(F.count("*").alias("n")).where(F.col("n") >= LEARNED).collect()}
    languages = tuple(sorted(counts))
    names = [*languages, UNKNOWN]
    share = F.element_at(F.create_map(*[F.lit(x) for name in names for x in (name, min(1.0, LABELLED / counts.get(name, 1)))]), F.col("declared"))
    sample = lettered.where(F.col("declared").isin(*languages) & (F.xxhash64("id") / 2.0**64 + 0.5 <= share)).select("text", "declared")
    found = _likelihoods(rows.select("id", "declared", "host", "text"), learn_trigrams(sample, languages))
    found = found.withColumn("alone", _normalised(F.col("evidence")))
    found = found.withColumn("site", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)).withColumn("suffix", F.substring_index("host", ".", -1))
    found = written(found, "language-evidence")

    count = len(names)
    corpus = _sums(found, [], count, "n").first()
    total = corpus[0] if corpus and corpus[0] and corpus[0][0] is not None else [0.0] * count
    base = F.array(*[F.lit((n + 1.0) / (sum(total) + count)) for n in total])
    suffixes = _sums(found, ["suffix"], count, "n").select("suffix", _leaning(F.col("n"), base).alias("suffix_prior"))
    hosts = _sums(found, ["suffix", "site", "host"], count, "host_sums").where("host is not null")
    sites = hosts.groupBy("suffix", "site").agg(F.array(*[F.sum(F.col("host_sums")[k]) for k in range(count)]).alias("site_sums"))
    sites = sites.join(suffixes, "suffix").select("site", "suffix", _leaning(F.col("site_sums"), F.col("suffix_prior")).alias("site_prior"))
    priors = written(hosts.join(sites, ["site", "suffix"]).select("host", "host_sums", "site_prior"), "host-priors")
    tags = _sums(found.where("declared is not null"), ["declared"], count, "tag_sums")
    tags = tags.select(F.col("declared").alias("tag"), F.concat(F.slice(F.zip_with("tag_sums", F.array(*map(F.lit, total)), lambda n, t: (n + 0.01) / (t + 0.05)), 1, count - 1), F.array(F.lit(MISTAGGED))).alias("tag_odds"))

    fused = found.join(priors, "host", "left").join(tags, F.col("declared") == F.col("tag"), "left")
    others = F.zip_with("host_sums", "alone", lambda n, own: F.greatest(n - own, F.lit(0.0)))
    prior = F.coalesce(_leaning(others, F.col("site_prior")), base)
    odds = F.coalesce("tag_odds", F.array(*[F.lit(1.0)] * count))
    weights = F.zip_with(F.zip_with("evidence", prior, lambda e, p: e + F.log(p)), odds, lambda e, t: e + F.log(t))
    fused = fused.withColumn("posterior", _normalised(weights))
    labels = F.array(*map(F.lit, names))

    def best(values: Column) -> Column:
        return F.element_at(labels, F.array_position(values, F.array_max(values)).cast("int"))

    rare = F.col("declared").isNotNull() & ~F.col("declared").isin(*names)
    language = best(F.col("posterior"))
    language = F.when(rare & (language == UNKNOWN), F.col("declared")).otherwise(language if languages else F.col("declared"))
    return fused.select("id", "declared", "host", best(F.col("alone")).alias("text_language"), language.alias("language"), F.array_max("posterior").alias("probability"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every web page from its text, its ``lang`` attribute and its address."""
    pages = corpus_table(spark, base_dir, "pages")
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    declared = F.regexp_extract("html", r"""(?is)^[^>]*?(?:>[^>]*?){0,3}<html\b[^>]*?\blang\s*=\s*["']?([\w-]+)""", 1)
    host = F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    rows = pages.select(F.col("page_id").alias("id"), text.alias("text"), declared.alias("declared"), F.nullif(host, F.lit("")).alias("host"))
    return identify(rows).withColumnRenamed("id", "page_id")


def known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those in no known language; the source stands for the host and ``lang`` for the declared tag."""
    row = free_name(docs, "row")
    keyed = docs.withColumn(row, row_key(docs))
    rows = keyed.select(F.col(row).alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    rejected = identify(rows).where(F.col("language") == UNKNOWN).select(F.col("id").alias(row)).distinct()
    return keyed.join(written(rejected, "rejected"), row, "left_anti").select(docs.columns)

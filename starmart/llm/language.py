"""Language of documents by Bayesian fusion of evidence.

The text itself gives likelihoods from frequencies of three-byte sequences.
Three further pieces of evidence are weighed by how well they agree with the
texts of the whole corpus, which grouped sums over all documents tell:

* the language that the document declares,
* the suffix of its address,
* its host: the other documents of the host, smoothed by those of the host's
  domain, which are smoothed by the whole corpus.

Every declared language is known, however few texts declare it.  A text that fits
no known language better than even frequencies is `und`, unless it declares a
language that hardly any other text shows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.documents import read_table
from starmart.llm.tables import count_cells
from starmart.llm.words import LOWER, NOT_ALPHANUMERIC, portions, text_index, texts_of
from starmart.operators.joins import broadcast_if_small
from starmart.sources.storage import materialize

UNDETERMINED = "und"
#: Hashed three-byte sequences.
GRAM_BITS = 14
#: Sequences of one text overlap and repeat, so they count as this many independent ones at most.
INDEPENDENT_GRAMS = 40
#: Documents that a smaller group borrows from a larger one.
BORROWED = 5.0
#: How likely a text is in no known language before it is read; a few odd words are no proof.
UNKNOWN_SHARE = 1e-9
#: Sequences that each profile borrows, half of them as frequent as in all common languages together and half even.
BORROWED_GRAMS = 1 << GRAM_BITS
#: Codes of language tags that name no single language.
NO_LANGUAGE = ("mis", "mul", UNDETERMINED, "zxx")
#: Texts in Latin letters have a larger share of vowels than this in any language.
LEAST_VOWELS = 0.3


class Profiles(NamedTuple):
    """Languages, `und` last, for each the log frequency of every hashed sequence, and how many it was learned from."""

    languages: list[str]
    logs: np.ndarray
    sizes: np.ndarray


def _grams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, number of texts, hashed sequences, text of each) for portions of the texts.

    Letters count in lower case.  Digits say nothing about a language, so they
    count as blanks, and sequences of blanks are left out.
    """
    texts = texts_of(column)
    plain = np.where(NOT_ALPHANUMERIC, np.uint8(0x20), LOWER).astype(np.uint32)
    plain[ord("0") : ord("9") + 1] = 0x20
    for first, end in portions(texts.offsets, 1 << 20):
        offsets = texts.offsets[first : end + 1] - texts.offsets[first]
        data = plain[texts.data[texts.offsets[first] : texts.offsets[end]]]
        if len(data) < 3:
            yield first, end - first, np.zeros(0, np.int64), np.zeros(0, np.int64)
            continue
        grams = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        text = text_index(offsets)
        inside = (text[:-2] == text[2:]) & (grams != 0x202020)
        hashed = (grams[inside] * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
        yield first, end - first, hashed.astype(np.int64), text[:-2][inside]


def _language_code(column: Column) -> Column:
    """The main part of a language tag: `en` for `en-GB`; null for none."""
    code = F.regexp_extract(F.lower(column), "^ *([a-z]{2,3})(?![a-z])", 1)
    return F.when(~code.isin("", *NO_LANGUAGE), code)


def train_profiles(docs: DataFrame, declared: str = "lang", text_column: str = "text") -> Profiles:
    """Count the three-byte sequences of all texts by the language that they declare.

    The fewer texts a language has, the more its profile follows those of all
    common languages together.  Texts that declare none may be noise and take no part.
    """
    texts = docs.select(_language_code(F.col(declared)).alias("language"), F.col(text_column).alias("text"))
    found = texts.select("language").where(F.col("language").isNotNull()).distinct()
    languages = sorted(x.language for x in found.collect())  # there are some hundred languages
    number = {x: i for i, x in enumerate(languages)}

    def cells(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        of_text = np.array([number[x] for x in batch.column(0).to_pylist()], np.int64)
        for first, _, grams, text in _grams(batch.column(1)):
            yield (of_text[first + text] << GRAM_BITS) + grams

    counts = count_cells(texts.where(F.col("language").isNotNull()), cells, max(1, len(languages)) << GRAM_BITS)
    counts = counts.reshape(-1, 1 << GRAM_BITS)[: len(languages)]
    sizes = counts.sum(axis=1)
    # A rare text must not reach other languages by what they borrow.
    whole = counts[sizes >= BORROWED_GRAMS].sum(axis=0)
    borrowed = BORROWED_GRAMS / 2 * (whole / max(whole.sum(), 1) + 0.5**GRAM_BITS)
    counts = counts + borrowed
    even = np.full((1, 1 << GRAM_BITS), -GRAM_BITS * np.log(2))
    return Profiles([*languages, UNDETERMINED], np.vstack([np.log(counts / (sizes[:, None] + BORROWED_GRAMS)), even]), sizes)


def _without_own(profiles: Profiles, declared: np.ndarray, found: np.ndarray, grams: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Log likelihood of each text in the language that it declares, as learned from the other texts."""
    inside = declared[text] >= 0
    grams, text = grams[inside], text[inside]
    _, each, own = np.unique((text << GRAM_BITS) + grams, return_inverse=True, return_counts=True)
    language = declared[text]
    counts = np.exp(profiles.logs[language, grams]) * (profiles.sizes[language] + BORROWED_GRAMS) - own[each]
    # The even half of what is borrowed stays in any case.
    least = BORROWED_GRAMS / 2 * 0.5**GRAM_BITS
    return np.bincount(text, np.log(np.maximum(counts, least)), len(found)) - found * np.log(
        np.maximum(profiles.sizes[declared] - found, 0) + BORROWED_GRAMS
    )


def _text_evidence(evidence: DataFrame, profiles: Profiles, learned: bool) -> DataFrame:
    """Replace `text` by `chances`: the log likelihood of each language."""
    shared = evidence.sparkSession.sparkContext.broadcast(profiles)
    others = [c for c in evidence.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        codes = pa.array(known.languages[:-1], pa.string())
        for batch in batches:
            *kept, texts = batch.columns
            declares = pc.fill_null(pc.index_in(batch.column("declared").cast(pa.string()), codes), -1).to_numpy()
            for first, size, grams, text in _grams(texts):
                found = np.bincount(text, minlength=size)
                weight = np.minimum(found, INDEPENDENT_GRAMS) / np.maximum(found, 1)
                logs = np.stack([np.bincount(text, x[grams], size) * weight for x in known.logs], axis=1)
                declared = declares[first : first + size]
                at = np.flatnonzero((declared >= 0) & (found > 0))
                if len(at):
                    language = declared[at]
                    if learned:
                        logs[at, language] = (_without_own(known, declared, found, grams, text) * weight)[at]
                    # A language that other texts hardly show may look like anything.
                    rare = known.sizes[language] - found[at] * learned < BORROWED_GRAMS
                    at, language = at[rare], language[rare]
                    logs[at, language] = np.maximum(logs[at, language], logs[at, -1])
                logs[found > 0, -1] += np.log(UNKNOWN_SHARE)
                lists = pa.ListArray.from_arrays(np.arange(0, logs.size + 1, logs.shape[1], np.int32), logs.ravel())
                yield pa.RecordBatch.from_arrays([*(x[first : first + size] for x in kept), lists], [*others, "chances"])

    fields = [f"{x.name} {x.dataType.simpleString()}" for x in evidence.schema if x.name != "text"]
    return evidence.select(*others, "text").mapInArrow(run, ", ".join([*fields, "chances array<double>"]))


def _shares(logs: Column) -> Column:
    """Log chances as probabilities."""
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda total, y: total + y))


def _sums(rows: DataFrame, by: list[str], size: int) -> DataFrame:
    """For each group, how many of its documents are in each language by their texts."""
    sums = F.array(*[F.sum(F.get("by_text", F.lit(i))) for i in range(size)])
    return materialize(rows.groupBy(*by).agg(sums.alias("sums")), "language-sums")


def identify(evidence: DataFrame, profiles: Profiles, learned: bool = False) -> DataFrame:
    """Language of each row of (doc_id, text, declared, suffix, host, domain).

    Returns (doc_id, language, probability, text_language).  `text_language` is
    what the text says alone; it is null for a text without letters,
    which gets its language from the rest.  Missing evidence, null in any
    column, counts for no language.  Each row gives one row, repeated or without an id.
    `learned` tells that the profiles were learned from these texts too, so that
    none is taken as proof of what it declares itself.
    """
    size = len(profiles.languages)
    rows = _text_evidence(evidence.withColumn("declared", _language_code(F.col("declared"))), profiles, learned)
    rows = materialize(rows.withColumn("by_text", _shares(F.col("chances"))), "language-evidence")
    whole = _sums(rows, [], size).first()
    totals = [(x or 0.0) + 1.0 for x in whole.sums]
    overall = F.array(*[F.lit(x / sum(totals)) for x in totals])

    # How often documents in each language declare this language, or have this suffix.
    for name in ("declared", "suffix"):
        groups = _sums(rows.where(F.col(name).isNotNull()), [name], size)
        known = [(x or 0.0) for x in _sums(groups.withColumnRenamed("sums", "by_text"), [], size).first().sums]
        rare = F.aggregate("sums", F.lit(0.0), lambda total, x: total + x) / max(sum(known), 1.0)
        share = F.zip_with("sums", F.array(*map(F.lit, known)), lambda x, n: F.log((x + BORROWED * rare) / (n + BORROWED)))
        rows = rows.join(broadcast_if_small(groups.select(name, share.alias(f"{name}_chances"))), name, "left")

    # What the other documents of the host say, with documents borrowed from the domain and all.
    domains = _sums(rows, ["domain"], size).withColumnRenamed("sums", "domain_sums")
    hosts = _sums(rows, ["domain", "host"], size).withColumnRenamed("sums", "host_sums")
    both = materialize(hosts.join(broadcast_if_small(domains), "domain"), "host-sums")
    rows = rows.join(broadcast_if_small(both), ["domain", "host"], "left")

    def smoothed(sums: str, larger: Column) -> Column:
        others = F.zip_with(F.coalesce(F.col(sums), F.col("by_text")), "by_text", lambda x, own: F.greatest(x - own, F.lit(0.0)))
        count = F.aggregate(others, F.lit(0.0), lambda total, x: total + x)
        return F.zip_with(others, larger, lambda x, y: (x + BORROWED * y) / (count + BORROWED))

    rows = rows.withColumn("domain_prior", smoothed("domain_sums", overall))
    rows = rows.withColumn("prior", smoothed("host_sums", F.col("domain_prior")))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    nothing = F.array_repeat(F.lit(0.0), size)
    total = add("chances", F.transform("prior", lambda x: F.log(x)))
    for name in ("declared", "suffix"):
        total = add(total, F.coalesce(F.col(f"{name}_chances"), nothing))
    # Any sequence lowers the chance of even frequencies.
    text_says = F.element_at("chances", -1) < 0
    rows = rows.select("doc_id", "by_text", text_says.alias("text_says"), total.alias("total"))
    rows = rows.withColumn("all", _shares(F.col("total")))
    languages = F.array(*map(F.lit, profiles.languages))
    best = lambda shares: F.element_at(languages, F.array_position(shares, F.array_max(shares)).cast("int"))
    return rows.select(
        "doc_id",
        best(F.col("all")).alias("language"),
        F.array_max("all").alias("probability"),
        F.when(F.col("text_says"), best(F.col("by_text"))).alias("text_language"),
    )


def document_evidence(docs: DataFrame) -> DataFrame:
    """Evidence of a table of documents, whose source stands for the host."""
    return docs.select(
        "doc_id",
        "text",
        F.col("lang").alias("declared"),
        F.lit(None).cast("string").alias("suffix"),
        F.col("source").alias("host"),
        F.lit("").alias("domain"),
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """Evidence of web pages (page_id, url, html): their text without markup, and what markup and address tell."""
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    return pages.select(
        F.col("page_id").alias("doc_id"),
        text.alias("text"),
        F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z-]+)", 1).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"),
        host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"),
    )


def _is_noise(text: Column) -> Column:
    """Whether letters have too few vowels for any language, by three standard deviations.

    All letters but the consonants of a-z count as vowels, so other scripts are never noise.
    """
    letters = F.regexp_count(text, F.lit(r"\p{L}"))
    vowels = F.regexp_count(text, F.lit(r"[\p{L}&&[^b-df-hj-np-tv-xzB-DF-HJ-NP-TV-XZ]]"))
    return vowels < LEAST_VOWELS * letters - 3 * F.sqrt(LEAST_VOWELS * (1 - LEAST_VOWELS) * letters)


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """`docs` without texts that have no letters, or that fit no known language and are noise.

    A text in a language that no other text has stays, whether it declares it or not.
    """
    found = identify(document_evidence(docs), train_profiles(docs), learned=True)
    empty = F.col("text_language").isNull()
    doubtful = found.where((F.col("language") == UNDETERMINED) | empty).select("doc_id", empty.alias("empty"))
    doubtful = materialize(doubtful, "no-known-language")
    unknown = broadcast_if_small(doubtful.where(~F.col("empty")).select("doc_id"))
    noise = docs.join(unknown, "doc_id", "left_semi").where(_is_noise(F.col("text"))).select("doc_id")
    rejected = materialize(doubtful.where("empty").select("doc_id").unionByName(noise), "no-language")
    return docs.join(broadcast_if_small(rejected), "doc_id", "left_anti")


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of all `pages`, with profiles learned from all `documents` and the pages themselves."""
    pages = page_evidence(read_table(spark, source_dir, "pages"))
    texts = read_table(spark, source_dir, "documents").select("lang", "text")
    profiles = train_profiles(texts.unionByName(pages.select(F.col("declared").alias("lang"), "text")))
    return identify(pages, profiles, learned=True).withColumnRenamed("doc_id", "page_id")

"""Languages of web pages by Bayesian fusion of all the evidence about them.

A page's text gives a likelihood for each language, from character triples
counted in documents of known language.  The declared markup language, the
suffix of the address and the host add what pages like it usually are: these
shares come from grouped counts, each level smoothed towards the next more
general one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.staging import staged

TRIPLES = 1 << 14
#: Overlapping triples aren't independent; each counts as so much of an observation.
TEXT_WEIGHT = 0.2
#: Pages that the next more general level of evidence counts for.
PRIOR_PAGES = 4.0
_NOT_TEXT = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>|&[a-z]+;"
_DECLARED = r"""(?is)<html[^>]*?\blang\s*=\s*["']?([a-z]{2,3})"""


def page_text(html: Column) -> Column:
    """What a page shows, without markup, scripts and styles."""
    return F.trim(F.regexp_replace(F.coalesce(html, F.lit("")), _NOT_TEXT, " "))


def triple_numbers(text: bytes) -> np.ndarray:
    """A hash below ``TRIPLES`` of every three adjacent bytes of a text in lower case."""
    letters = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
    return ((letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(2654435761)) >> np.uint32(18)


def triple_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``docs`` (text, lang) and the log share of each triple in each language.

    All documents are counted, each task summing its own first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                sums.setdefault(lang, np.zeros(TRIPLES, np.int64))
                sums[lang] += np.bincount(triple_numbers(text.as_py()), minlength=TRIPLES)
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], names=["lang", "triple", "n"])

    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", F.col("text").cast("binary"))
    rows = known.mapInArrow(count, "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(rows["lang"].to_pylist()))
    counts = np.full((TRIPLES, len(langs)), 0.5)
    if langs:
        places = {lang: place for place, lang in enumerate(langs)}
        counts[rows["triple"].to_numpy(), [places[lang] for lang in rows["lang"].to_pylist()]] += rows["n"].to_numpy()
    return langs, np.log(counts / counts.sum(axis=0))


def text_chances(spark, text: Column, model: np.ndarray) -> Column:
    """The chance of each language by the text alone (array<double>); equal for a text without letters."""
    shared = spark.sparkContext.broadcast(model.astype(np.float32))

    @F.arrow_udf("array<double>")
    def chances(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            body = text.as_py() or b""
            logs = TEXT_WEIGHT * shared.value[triple_numbers(body)].sum(axis=0, dtype=np.float64) if body else np.zeros(model.shape[1])
            shares = np.exp(logs - logs.max())
            rows.append(shares / shares.sum())
        return pa.array(rows, pa.list_(pa.float64()))

    return chances(text.cast("binary"))


def _sums(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Expected pages of each language for every value of a key."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.array(*(F.sum(F.col("chances")[i]) for i in range(size))).alias(f"{key}_pages"))


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """(page_id, language, probability, text_language, declared) of every row of ``pages`` (page_id, url, html).

    ``docs`` (text, lang) supply the languages.  A page's own share is taken
    out of the counts of its host, its suffix and its declared language, so
    it never confirms itself.  Null or empty pages are judged by their
    address, and by the general share of languages if that is null too.
    """
    langs, model = triple_model(docs)
    size = len(langs)
    if not size:
        raise ValueError("no document of known language")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(
        "page_id",
        F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), _DECLARED, 1)), F.lit("")).alias("declared"),
        text_chances(pages.sparkSession, page_text(F.col("html")), model).alias("chances"),
    ).withColumn("suffix", F.regexp_extract("host", r"([^.]+)\.?$", 1))
    rows = staged(rows, "pages")
    total = rows.agg(*(F.sum(F.col("chances")[i]) for i in range(size))).first()
    general = (np.array([value or 0.0 for value in total]) + 1) / (sum(value or 0.0 for value in total) + size)
    for key in ("suffix", "declared", "host"):
        rows = rows.join(staged(_sums(rows, key, size), key), key, "left")

    def smoothed(pages_of: str, more_general: Column) -> Column:
        others = F.zip_with(pages_of, "chances", lambda pages, own: F.greatest(pages - own, F.lit(0.0)))
        count = F.aggregate(others, F.lit(0.0), lambda a, b: a + b)
        shares = F.zip_with(others, more_general, lambda pages, share: (pages + PRIOR_PAGES * share) / (count + PRIOR_PAGES))
        return F.coalesce(shares, more_general)

    overall = F.array(*(F.lit(float(share)) for share in general))
    rows = rows.withColumn("by_suffix", smoothed("suffix_pages", overall))
    rows = rows.withColumn("by_host", smoothed("host_pages", F.col("by_suffix"))).withColumn("by_declared", smoothed("declared_pages", overall))
    # Text and address are independent given the language; so is the declaration, whose general share is divided out.
    joint = F.zip_with("chances", "by_host", lambda text, prior: (text + 1e-12) * prior)
    joint = F.zip_with(joint, F.zip_with("by_declared", overall, lambda share, general: share / general), lambda a, b: a * b)
    best = F.array_max(F.col("joint"))
    names = F.array(*(F.lit(lang) for lang in langs))
    return rows.withColumn("joint", joint).select(
        "page_id",
        F.element_at(names, F.array_position("joint", best).cast("int")).alias("language"),
        (best / F.aggregate("joint", F.lit(0.0), lambda a, b: a + b)).alias("probability"),
        F.element_at(names, F.array_position("chances", F.array_max("chances")).cast("int")).alias("text_language"),
        "declared",
    )

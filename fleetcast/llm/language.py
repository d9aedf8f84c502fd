"""Language of web pages from text, markup, address and host evidence, fused by Bayes' rule."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm import common
from fleetcast.session import ship_to_workers

# Labelled documents that the text model is fitted to, at most.
TRAINING_DOCUMENTS = 10_000
# Byte trigrams are counted in this many hashed cells.
CELLS = 2**15
# Neighbouring trigrams repeat each other's evidence; a text counts as this many at most.
TEXT_EVIDENCE = 60.0
# Pages that a level of the host hierarchy weighs as much as what it inherits.
PRIOR_PAGES = 5.0

_declared = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", re.I)
_hidden = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)


def visible_text(html: str | None) -> str:
    """Text of a page without tags, comments, scripts and styles."""
    return unescape(_hidden.sub(" ", html or ""))


def trigram_cells(text: str) -> np.ndarray:
    """Hashed cells of the byte trigrams of the lower-cased letters of a text, white space folded to one blank."""
    letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    data = np.frombuffer(letters.encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64)
    return (((data[:-2] * 961 + data[1:-1]) * 961 + data[2:]) * np.uint32(2654435761) >> np.uint32(17)).astype(np.int64)


def fit_text_model(sample: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``sample`` (text, label) and the log likelihood of every trigram cell in each."""
    ship_to_workers(sample.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                cells = np.bincount(trigram_cells(text or ""), minlength=CELLS)
                totals[label] = totals.get(label, 0) + cells
        for label, cells in totals.items():
            used = np.flatnonzero(cells)
            yield pd.DataFrame({"label": label, "cell": used, "n": cells[used]})

    counts = sample.mapInPandas(count, "label string, cell int, n long").groupBy("label", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["label"].unique())
    table = np.full((CELLS, len(languages)), 0.5)
    table[counts["cell"], [languages.index(v) for v in counts["label"]]] += counts["n"]
    return languages, np.log(table / table.sum(axis=0))


def text_posterior(text: str, table: np.ndarray) -> np.ndarray:
    """Probability of each language from the text alone, with a flat prior; flat for a text without letters."""
    cells = trigram_cells(text)
    scores = table[cells].sum(axis=0) * min(1.0, TEXT_EVIDENCE / max(1, len(cells)))
    chances = np.exp(scores - scores.max())
    return chances / chances.sum()


def host_of(url: Column) -> Column:
    """Lower-case host of an address, empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit("")))


def _plus(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def page_languages(pages: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """Language of every page: page_id, lang, confidence, text_lang, declared_lang, host.

    Four kinds of evidence are multiplied: the text's likelihood; how often pages of each
    language declare the page's ``<html lang>``; the language code in its address; and the share of each language on the
    page's host. A host's shares are smoothed by those of its registered domain, these by its
    address suffix, and these by all pages. All shares are grouped sums of the text
    posteriors, without the page's own.

    A page without text, markup, address or host loses only that evidence; one without any gets the most common
    language. Null and repeated ids keep one row for each input row. Without any known ``languages`` a page has the one it declares, if
    any, and no confidence.
    """
    if not languages:
        declared = F.nullif(F.lower(F.regexp_extract("html", f"(?i){_declared.pattern}", 1)), F.lit(""))
        return pages.select("page_id", declared.alias("lang"), F.lit(None).cast("double").alias("confidence"), F.lit(None).cast("string").alias("text_lang"),
                            declared.alias("declared_lang"), host_of(F.col("url")).alias("host"))
    ship_to_workers(pages.sparkSession)
    n = len(languages)

    def read_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_posterior(visible_text(h.as_py()), table).tolist() for h in batch.column("html")]
            tags = [_declared.search(h.as_py() or "") for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array([t[1].lower() if t else None for t in tags], pa.string()),
                 pa.array(values, pa.list_(pa.float64()))], names=["page_id", "url", "declared_lang", "by_text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    evidence = pages.select("page_id", "url", "html").mapInArrow(
        read_text, f"page_id {kind}, url string, declared_lang string, by_text array<double>")
    codes = "|".join(map(re.escape, languages))
    host = host_of(F.col("url"))
    evidence = common.save(evidence.select(
        "page_id", "declared_lang", "by_text", host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"), F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"),
        # Values outside the known languages share one cell, so these tables stay small.
        F.when(F.col("declared_lang").isin(languages), F.col("declared_lang")).otherwise("").alias("declared"),
        F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), rf"/({codes})(?:[/?#]|$)", 1).alias("address")), "language")

    def sums(*keys: str) -> DataFrame:
        totals = [F.sum(F.col("by_text")[k]) for k in range(n)]
        return evidence.groupBy(*keys).agg(F.array(*totals).alias("sum_" + (keys[-1] if keys else "all")))

    everywhere = [total or 1.0 for total in sums().first()[0]]
    joined = evidence
    for key in ("suffix", "domain", "host"):
        joined = joined.join(sums(key), key)
    for key in ("declared", "address"):
        joined = joined.join(F.broadcast(sums(key)), key)

    overall = F.array(*[F.lit(float(v)) for v in everywhere])
    size = lambda total: F.aggregate(total, F.lit(0.0), lambda a, x: a + x)
    without_own = lambda total: F.zip_with(total, "by_text", lambda t, p: F.greatest(t - p, F.lit(0.0)))
    share = F.transform(overall, lambda x: x / F.lit(float(sum(everywhere))))
    for key in ("suffix", "domain", "host"):
        counts = without_own(F.col(f"sum_{key}"))
        joined = joined.withColumn(f"counts_{key}", counts).withColumn(f"share_{key}", F.zip_with(
            F.col(f"counts_{key}"), share, lambda c, s: c + s * PRIOR_PAGES))
        joined = joined.withColumn(f"share_{key}", F.transform(f"share_{key}", lambda x: x / (size(F.col(f"counts_{key}")) + PRIOR_PAGES)))
        share = F.col(f"share_{key}")
    product = F.zip_with("by_text", share, lambda p, s: F.log(p + 1e-12) + F.log(s + 1e-12))
    for key in ("declared", "address"):
        # How likely a page of each language is to carry this mark.
        rate = F.zip_with(without_own(F.col(f"sum_{key}")), overall, lambda c, t: F.log((c + 0.5) / (t + 1.0)))
        product = F.zip_with(product, rate, lambda a, b: a + b)
    named = F.array(*[F.lit(v) for v in languages])
    scored = joined.withColumn("score", product).withColumn("best", F.array_max("score"))
    by_text = F.element_at(named, F.array_position("by_text", F.array_max("by_text")).cast("int"))
    return scored.select(
        "page_id", F.element_at(named, F.array_position("score", F.col("best")).cast("int")).alias("lang"),
        (1 / F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))).alias("confidence"),
        by_text.alias("text_lang"), "declared_lang", "host")


def web_page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page, with a text model fitted to a bounded sample of documents of known language."""
    docs = common.read(spark, folder, "documents")
    known = docs.select("doc_id", "lang").filter("lang IS NOT NULL")
    sample = common.labelled_sample(docs.select("doc_id", "text"), known, "lang", TRAINING_DOCUMENTS, each_label=True)
    return page_languages(common.read(spark, folder, "pages"), *fit_text_model(sample))

"""Tell the language of web pages by fusing four kinds of evidence in Bayes' way.

The text speaks through the likelihood of its byte trigrams in each language. The page's markup may declare
a language. The host's other pages and those under the same address suffix give a prior, computed by
grouped aggregation: a host with few pages leans on its suffix, and a suffix on all pages. A page's own
vote is taken out of its priors, so its text does not count twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlab.llm.shared import written
from retainlab.llm.text import mix, plain, text_blocks
from retainlab.llm.url_filter import host

#: Cells that trigrams are hashed to, and labelled texts that the likelihoods are fitted on.
CELLS = 1 << 14
MOST_LABELLED = 5000
#: Labelled texts that a rarer language has at least, if there are so many.
LEAST_OF_LANGUAGE = 200
#: Trigrams of one text overlap and repeat: a long text counts as this many independent ones.
MOST_EVIDENCE = 40
#: How often a declared language is right.
DECLARED_RIGHT = 0.9
#: Pages that the next wider level counts for in a prior.
PRIOR_WEIGHT = 5.0
#: Elements whose content is no text, by the pattern of their beginning and of their end.
HIDDEN = [(re.compile(rb"<script\b", re.I), re.compile(rb"</script\s*>", re.I)), (re.compile(rb"<style\b", re.I), re.compile(rb"</style\s*>", re.I)),
          (re.compile(rb"<!--"), re.compile(rb"-->"))]


def without_markup(html: bytes) -> bytes:
    """The page's text, with a space for each tag, comment, script and style.

    One pass forward: an end that is missing once is not looked for again, so unclosed elements cost nothing.
    """
    parts, at, hidden = [], 0, HIDDEN
    while (begin := html.find(b"<", at)) >= 0:
        end = html.find(b">", begin) + 1
        if not end:
            break
        for kind in hidden:
            if opened := kind[0].match(html, begin):
                close = kind[1].search(html, opened.end())
                if close:
                    end = close.end()
                else:
                    hidden = [x for x in hidden if x is not kind]
                break
        parts.append(html[at:begin])
        at = end
    return b" ".join([*parts, html[at:]])


def _cells(text: bytes) -> np.ndarray:
    data = np.frombuffer(b" ".join([b"", *plain(text).split(), b""]), np.uint8).astype(np.uint64)
    if len(data) < 3:
        return np.zeros(0, np.int64)
    return (mix(data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]) % np.uint64(CELLS)).astype(np.int64)


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages found in ``labelled``, and the log-likelihood of each trigram cell in each of them.

    About MOST_LABELLED rows are used, and more only where a language would have fewer than
    LEAST_OF_LANGUAGE. They are drawn by a hash of their text, and the text with the lowest hash of each
    language is always among them. Rows without a language are not used.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    draw = F.xxhash64("text")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"), F.min(draw).alias("lowest")).collect()
    share = MOST_LABELLED / max(sum(x["n"] for x in sizes), 1)
    limits = {x["lang"]: max(x["lowest"], int(min(1.0, max(share, LEAST_OF_LANGUAGE / x["n"])) * 2**64) - 2**63 - 1) for x in sizes}
    if limits:
        rows = rows.where(draw <= F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[F.col("lang")])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            counts: dict[str, np.ndarray] = {}
            for lang, text in zip(batch.column(0).to_pylist(), texts):
                counts.setdefault(lang, np.zeros(CELLS, np.int64))
                counts[lang] += np.bincount(_cells(text), minlength=CELLS)
            for lang, n in counts.items():
                at = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(n[at])], names=["lang", "cell", "n"])

    cells = rows.mapInArrow(counted, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(cells["lang"].unique())
    table = np.full((CELLS, len(langs)), 0.5)
    table[cells["cell"], cells["lang"].map({x: i for i, x in enumerate(langs)}).astype(int)] += cells["n"]
    return langs, np.log(table / table.sum(axis=0))


def _fuse(likelihood: Column, own: Column, declared: Column, counts: tuple[Column, Column, Column], langs: list[str]) -> Column:
    """The posterior of each language as an array, before it is scaled to sum to 1."""
    terms = []
    for i, lang in enumerate(langs):
        prior = F.lit(1.0 / len(langs))
        for level in counts:
            others = F.aggregate(level, F.lit(0.0), lambda a, x: a + x) - F.when(own >= 0, 1.0).otherwise(0.0)
            here = level[i] - F.when(own == i, 1.0).otherwise(0.0)
            prior = F.coalesce((here + PRIOR_WEIGHT * prior) / (others + PRIOR_WEIGHT), prior)
        claim = F.when(declared.isin(langs), F.when(declared == lang, DECLARED_RIGHT).otherwise((1 - DECLARED_RIGHT) / max(len(langs) - 1, 1))).otherwise(1.0)
        terms.append(F.exp(likelihood[i]) * claim * prior)
    return F.array(*terms)


def identify(pages: DataFrame, labelled: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id, host, ``declared`` language, ``lang`` and its ``probability``.

    A page without text is judged by its markup and address, one without an address by the priors of all
    pages. Repeated rows stay. Without any labelled text ``lang`` is null.
    """
    langs, table = fit(labelled)
    if not langs:
        return pages.select(id_col, host(F.col(url_col)).alias("host"), F.lit(None).cast("string").alias("declared"), F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            found, own = [], []
            for text in texts:
                cells = _cells(without_markup(text))
                total = table[cells].sum(axis=0) * min(1.0, MOST_EVIDENCE / max(len(cells), 1))
                found.append((total - total.max()).tolist())
                own.append(int(total.argmax()) if len(cells) else -1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.list_(pa.float64())), pa.array(own, pa.int32())], names=["id", "host", "declared", "likelihood", "own"])

    declared = F.lower(F.regexp_extract(html_col, r"(?i)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    id_type = pages.schema[id_col].dataType.simpleString()
    rows = written(
        pages.select(F.col(id_col).alias("id"), host(F.col(url_col)).alias("host"), F.nullif(declared, F.lit("")).alias("declared"), F.col(html_col).alias("text"))
        .mapInArrow(weighed, f"id {id_type}, host string, declared string, likelihood array<double>, own int")
        .withColumn("suffix", F.element_at(F.split("host", r"\."), -1)), "pages")
    votes = F.array(*[F.sum(F.when(F.col("own") == i, 1.0).otherwise(0.0)) for i in range(len(langs))])
    everywhere = rows.agg(votes.alias("all_votes"))
    suffixes = rows.where("suffix is not null").groupBy("suffix").agg(votes.alias("suffix_votes"))
    hosts = rows.where("host is not null").groupBy("host").agg(votes.alias("host_votes"))
    known = rows.join(hosts, "host", "left").join(suffixes, "suffix", "left").crossJoin(F.broadcast(everywhere))
    fused = known.withColumn("fused", _fuse(F.col("likelihood"), F.col("own"), F.col("declared"), (F.col("all_votes"), F.col("suffix_votes"), F.col("host_votes")), langs))
    best = F.array_max("fused")
    return fused.select(
        F.col("id").alias(id_col), "host", "declared", F.array(*map(F.lit, langs))[(F.array_position("fused", best) - 1).cast("int")].alias("lang"),
        (best / F.aggregate("fused", F.lit(0.0), lambda a, x: a + x)).alias("probability"))

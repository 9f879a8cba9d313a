"""URL filtering by rules and by two character language models.

Where a rule for a host and path fits, it decides. For every other URL, two
variable-order Markov models, one of accepted and one of rejected URLs, give
the likelihood of its characters; the difference per character is held
against a threshold calibrated on labelled URLs that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest context in characters; with its length and the next character it fits a 64-bit code.
ORDER = 5
ALPHABET = 256


def url_host(url: str = "url") -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(_rest(url), r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower)


def url_path(url: str = "url") -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: str) -> Column:
    text = F.col(url).cast("string")
    at = F.locate("://", text)
    return F.when(at > 0, F.expr(f"substring(cast(`{url}` as string), locate('://', cast(`{url}` as string)) + 3)")
                  ).otherwise(F.lit(""))


def matching_rule(rules: dict[str, bool], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest fitting rule and whether it allows, both null if none fits.

    A rule is ``host/path``: it fits the host and its subdomains where the URL's
    path starts with the rule's. Of equally long rules, the first by name wins.
    """
    rule = allowed = F.lit(None)
    for text in sorted(sorted(rules, reverse=True), key=len):
        name, slash, start = text.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))
        rule, allowed = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(allowed)
    return rule.cast("string"), allowed.cast("boolean")


def _pairs(data: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A code of each character with the context before it, for every context length.

    It holds the length, the context and the character in this order, so no two
    pairs share a code. It is -1 where the URL has fewer characters before that ``place``.
    """
    pairs = np.zeros((ORDER + 1, len(data)), np.int64)
    context = np.zeros(len(data), np.int64)
    for n in range(ORDER + 1):
        if n:
            context[n:] = (context[n:] << 8) | data[:-n]
        pairs[n] = np.where(place < n, -1, (n << (8 * ORDER + 8)) | (context << 8) | data)
    return pairs


def _characters(urls: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All characters in a row, each one's place in its URL, and its URL's number."""
    size = np.array([len(u) for u in urls], np.int64)
    data = np.frombuffer(b"".join(urls), np.uint8).astype(np.int64)
    return data, np.arange(len(data)) - np.repeat(np.cumsum(size) - size, size), np.repeat(np.arange(len(urls)), size)


class Counts:
    """How often each code occurs in rejected (0) and accepted (1) URLs."""

    def __init__(self, codes: np.ndarray, side: np.ndarray, times: np.ndarray) -> None:
        self.codes, row = np.unique(codes, return_inverse=True)
        # The last column is that of codes never seen.
        self.times = np.zeros((2, len(self.codes) + 1))
        np.add.at(self.times, (side, row), times)

    def of(self, codes: np.ndarray) -> np.ndarray:
        """The two counts of each code."""
        at = np.searchsorted(self.codes, codes)
        known = at < len(self.codes)
        known[known] = self.codes[at[known]] == codes[known]
        return self.times[:, np.where(known, at, -1)]


@dataclass
class UrlModel:
    """The exact counts of each context, and of each context with its next character."""

    contexts: Counts
    pairs: Counts
    threshold: float = 0.0

    def scores(self, urls: list[bytes]) -> np.ndarray:
        """The accepted minus the rejected log-likelihood per character; 0 for an empty URL."""
        if not urls:
            return np.zeros(0)
        data, place, row = _characters(urls)
        chance = np.full((2, len(data)), 1 / ALPHABET)
        for pairs in _pairs(data, place):
            # Each longer context counts for as much as it has been seen, on top of the shorter ones.
            longer = (self.pairs.of(pairs) + 2 * chance) / (self.contexts.of(pairs >> 8) + 2)
            chance = np.where(pairs >= 0, longer, chance)
        gain = np.bincount(row, np.log(chance[1]) - np.log(chance[0]), len(urls))
        return gain / np.maximum([len(u) for u in urls], 1)


def _model_text(url: str | None) -> bytes:
    return (url or "").lower().encode("utf-8", "replace")


def fit_url_model(labelled: DataFrame) -> UrlModel:
    """Learn from ``labelled(url, accepted)``; rows with a null in either are left out.

    Spark adds up the counts of all distinct URLs. The model has a row for every
    context and next character found, so it grows with the variety of the URLs.
    A tenth of the URLs, chosen by hash, is kept out of them to set the threshold
    where both kinds of error are equally frequent.
    """
    urls = labelled.where("url is not null and accepted is not null").select(
        F.col("url").cast("string"), F.col("accepted").cast("int").alias("accepted")).distinct()
    spare = F.pmod(F.xxhash64("url"), F.lit(10)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            side = batch["accepted"].to_numpy(zero_copy_only=False)
            data, place, row = _characters([_model_text(u) for u in batch["url"].to_pylist()])
            pairs = _pairs(data, place)
            found, times = np.unique((2 * pairs + side[row])[pairs >= 0], return_counts=True)
            yield pa.record_batch([pa.array(found >> 1), pa.array((found & 1).astype(np.int32)), pa.array(times)],
                                  ["pair", "accepted", "n"])

    sums = (urls.where(~spare).mapInArrow(count, "pair long, accepted int, n long").groupBy("pair", "accepted")
            .agg(F.sum("n").alias("n")).toArrow())
    pair, side, times = (sums[name].to_numpy() for name in ("pair", "accepted", "n"))
    model = UrlModel(Counts(pair >> 8, side, times), Counts(pair, side, times))

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.scores([_model_text(u) for u in batch["url"].to_pylist()])
            yield pa.record_batch([batch["accepted"], pa.array(np.clip(np.round(score * 200), -2000, 2000).astype(int))],
                                  ["accepted", "bin"])

    held = urls.where(spare).mapInArrow(bins, "accepted int, bin long").groupBy("accepted", "bin").count().toPandas()
    shares = np.zeros((2, 4001))
    for side in (0, 1):
        of = held[held["accepted"] == side]
        shares[side][of["bin"] + 2000] = of["count"] / max(of["count"].sum(), 1)
    # Accepted URLs below a cut and rejected ones at or above it are errors.
    wrong_accepted = np.concatenate([[0], np.cumsum(shares[1])])[:-1]
    wrong_rejected = shares[0].sum() - np.concatenate([[0], np.cumsum(shares[0])])[:-1]
    worst = np.maximum(wrong_accepted, wrong_rejected)
    best = np.flatnonzero(worst <= worst.min() + 1e-12)
    model.threshold = float((best[np.abs(best - 2000).argmin()] - 2000.5) / 200) if len(held) else 0.0
    return model


def filter_urls(pages: DataFrame, rules: dict[str, bool], model: UrlModel) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` of every row of ``pages(page_id, url)``.

    ``verdict`` is ``allow`` or ``block``: the rule's where one fits, else the
    models'. A null or empty URL has empty host and path and score 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.scores([_model_text(u) for u in batch["url"].to_pylist()])
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(found)], ["page_id", "url", "score"])

    scored = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(
        score, "page_id long, url string, score double")
    parts = scored.select("page_id", url_host().alias("host"), url_path().alias("path"), "score")
    rule, allowed = matching_rule(rules, F.col("host"), F.col("path"))
    allow = F.coalesce(allowed, F.col("score") >= model.threshold)
    return parts.select("page_id", "host", "path", rule.alias("rule"),
                        F.when(allow, "allow").otherwise("block").alias("verdict"), "score")

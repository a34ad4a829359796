"""Allow or block URLs by rules, and by lexical features where no rule fits.

URLs that a rule decides are the labelled examples: boosted trees learn from
their length, depth, digits, entropy, parameters and host suffix which other
URLs look like blocked ones.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordscale.llm import boosting

SAMPLE_ROWS = 20_000
BLOCK_SCORE = 0.5
FEATURES = (
    "length", "depth", "digit_ratio", "entropy", "parameters", "host_labels", "longest_part", "fragment", "suffix_share"
)


def _ascii_lower(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return _ascii_lower(host), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, written ``host/path``, that covers the URL; null if none does.

    A rule covers its host and all subdomains where the path starts with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, _, start = rule.partition("/")
        own = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(own & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _lexical(url: str | None, host: str, path: str) -> list[float]:
    url = url or ""
    counts = Counter(url)
    entropy = -sum(n / len(url) * log2(n / len(url)) for n in counts.values()) if url else 0.0
    query = url.partition("?")[2].partition("#")[0]
    return [
        len(url),
        path.count("/"),
        sum(counts[c] for c in "0123456789") / max(len(url), 1),
        entropy,
        len(query.split("&")) if query else 0,
        host.count(".") + 1 if host else 0,
        max(map(len, path.split("/"))),
        "#" in url,
    ]


def _suffix(host: str) -> str:
    return host.rpartition(".")[2]


@dataclass
class UrlModel:
    """Trees over lexical features, with the share of blocked examples of each host suffix."""

    trees: boosting.Trees
    suffixes: dict[str, float]
    other: float

    def features(self, urls: list, hosts: list[str], paths: list[str]) -> np.ndarray:
        rows = [[*_lexical(*x), self.suffixes.get(_suffix(x[1]), self.other)] for x in zip(urls, hosts, paths)]
        return np.array(rows, dtype=float).reshape(len(rows), len(FEATURES))


def fit_url_model(judged: DataFrame, sample_rows: int = SAMPLE_ROWS) -> UrlModel:
    """Fit on at most ``sample_rows`` distinct URLs that a rule decided (url, host, path, blocked).

    Without any such URL, or with one kind only, the model gives the share of blocked ones.
    """
    sample = (
        judged.where("blocked is not null").distinct().orderBy(F.xxhash64("url"), "url").limit(sample_rows).toPandas()
    )
    y = sample["blocked"].to_numpy(dtype=float)
    total, blocked = Counter(map(_suffix, sample["host"])), Counter()
    for host, bad in zip(sample["host"], y):
        blocked[_suffix(host)] += bad
    base = float(y.mean()) if len(y) else 0.0
    model = UrlModel(boosting.constant(base), {s: (blocked[s] + 20 * base) / (n + 20) for s, n in total.items()}, base)
    x = model.features(sample["url"].tolist(), sample["host"].tolist(), sample["path"].tolist())
    if len(y):
        model.trees = boosting.fit(x, y, [0] * (len(FEATURES) - 1) + [1])
    return model


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Each page's id, host, path, deciding ``rule`` (or null) and ``verdict``, allow or block.

    ``rules`` maps ``host/path`` to its verdict.  Where no rule fits, the trees
    decide; ``score`` is their probability of block for every URL.
    """
    host, path = url_parts(F.col(url_col))
    urls = pages.select(F.col(id_col), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    listed = F.coalesce(
        *(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()), F.lit(None).cast("string")
    )
    model = fit_url_model(urls.select("url", "host", "path", (listed == "block").alias("blocked")))

    def run(batches):
        for batch in batches:
            x = model.features(*(batch.column(c).to_pylist() for c in ("url", "host", "path")))
            columns = [batch.column(c) for c in (id_col, "host", "path", "rule")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(model.trees.score(x))], names=[id_col, "host", "path", "rule", "score"]
            )

    id_type = pages.schema[id_col].dataType.simpleString()
    scored = urls.mapInArrow(run, f"{id_col} {id_type}, host string, path string, rule string, score double")
    guess = F.when(F.col("score") >= BLOCK_SCORE, "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce(listed, guess))

"""URL filter: written host/path rules first, then association rules mined from labelled URLs.

Rules are combinations of a URL's tokens that Spark's FP-growth finds among the bad URLs. Tokens that always come together, as the
folders of one deep page do, would multiply the combinations without saying more, so one of them stands for all.
Everything is a DataFrame expression or Spark's own miner; no Python runs on executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.session import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SALTS = 64
MIN_URLS = 10  # bad URLs that a rule must be seen in, however many are labelled
CHANCE = 5  # standard deviations by which they must exceed what chance gives among so many combinations


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty for null or a string without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2))


def written_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of the ``(verdict, "host/path")`` rules that fits, and its verdict; null when none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for word, text in sorted(rules, key=lambda r: len(r[1])):  # the longest is tested first
        site, slash, rest = text.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + rest)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(word)).otherwise(verdict)
    return rule, verdict


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a URL: each host label, folder and word of the page's name, and what else it consists of."""
    host, path = url_parts(url)
    url = F.coalesce(url, F.lit(""))
    labels, folders = F.split(host, r"\."), F.split(path, "/")
    page = F.translate(F.element_at(folders, -1), UPPER, LOWER)
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    names = F.array_sort(F.transform(F.split(query, "&"), lambda part: F.substring_index(part, "=", 1)))

    def token(kind: str, value: Column, there: Column) -> Column:
        return F.array(F.when(there, F.concat(F.lit(kind + "="), value)))

    def tokens(kind: str, values: Column) -> Column:
        return F.transform(F.filter(values, lambda value: value != ""), lambda value: F.concat(F.lit(kind + "="), value))

    return F.array_distinct(F.array_compact(F.concat(
        token("scheme", F.substring_index(url, "://", 1), host != ""),
        token("top", F.element_at(labels, -1), host != ""),
        token("site", F.substring_index(host, ".", -2), F.size(labels) > 1),
        tokens("label", F.slice(labels, 1, F.size(labels) - 1)),
        tokens("folder", F.slice(folders, 1, F.size(folders) - 1)),
        tokens("word", F.split(page, r"[^\p{L}\p{M}\p{N}%]+")),
        token("ending", F.regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1), path.rlike(r"\.[A-Za-z0-9]{1,8}$")),
        token("query", F.array_join(names, "&"), query != ""),
        token("fragment", F.lit("yes"), url.contains("#")),
    )))


def mine_block_rules(labelled: DataFrame, url: str, bad: str, min_support: float | None = None,
                     min_confidence: float = 0.5) -> DataFrame:
    """Combinations of tokens whose URLs are mostly bad, as an inverted index ``key, tokens, confidence``.

    ``bad`` is a boolean column; rows where it is null teach nothing. A rule's ``key`` is
    its rarest token, so a URL meets few rules. ``min_support`` is the share of the labelled URLs that must be bad
    and hold the combination; by default that of ``MIN_URLS``,
    so that a single bad site is found in a table of any size. Rules that chance may explain are left out. Of tokens that stand
    in exactly the same labelled URLs, rules name the longest.
    """
    baskets = (labelled.where(F.col(bad).isNotNull())
               .select(F.array_sort(url_tokens(F.col(url))).alias("tokens"), F.col(bad).cast("bigint").alias("bad"))
               .groupBy("tokens").agg(F.count("*").alias("n"), F.sum("bad").alias("bad")))
    baskets = stage(baskets, "labelled-tokens")
    totals = F.sum("n").alias("n"), F.sum("bad").alias("bad")
    n, n_bad = baskets.agg(*totals).first()
    least = MIN_URLS if min_support is None else max(1, math.ceil(min_support * (n or 0) - 1e-9))
    usual = min(min_confidence, (n_bad or 0) / (n or 1))
    where = F.sum(F.xxhash64("tokens").cast("decimal(38,0)")).alias("where")  # equal for tokens of the same URLs
    single = (baskets.select(F.explode("tokens").alias("token"), "tokens", "n", "bad").groupBy("token").agg(*totals, where)
              .where(F.col("bad") >= least).groupBy("n", "bad", "where").agg(F.max_by("token", F.struct(F.length("token"), "token")).alias("key")))
    single = stage(single.select("key", "n"), "frequent-tokens")
    sets = (baskets.select("*", F.explode("tokens").alias("key")).join(single.select("key"), "key")
            .groupBy("tokens", "n", "bad").agg(F.array_sort(F.collect_list("key")).alias("rest"))
            .groupBy("rest").agg(*totals))
    sets = stage(sets, "token-sets")
    bad_urls = sets.where("bad > 0").select("rest", F.explode(F.sequence(F.lit(1), F.col("bad")))).select("rest")
    miner = FPGrowth(itemsCol="rest", minSupport=min(1.0, (least - 0.5) / max(1, n_bad or 0)))
    found = stage(miner.fit(bad_urls).freqItemsets.select(F.array_sort("items").alias("tokens"), F.col("freq").alias("bad")), "frequent-sets")
    keyed = (found.select("*", F.explode("tokens").alias("key")).join(single, "key")
             .groupBy("tokens", "bad").agg(F.min_by("key", F.struct("n", "key")).alias("key")))
    held = (sets.select("rest", "n", F.explode("rest").alias("key")).join(keyed, "key")
            .where(F.size(F.array_except("tokens", "rest")) == 0).groupBy("key", "tokens", "bad").agg(F.sum("n").alias("n")))
    by_chance = F.col("bad") - usual * F.col("n") < CHANCE * F.sqrt(usual * (1 - usual) * F.col("n"))
    return held.where(~by_chance).select("key", "tokens", (F.col("bad") / F.col("n")).alias("confidence")).where(F.col("confidence") >= min_confidence)


def judge_urls(urls: DataFrame, url: str, rules: Sequence[tuple[str, str]], mined: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``confidence`` and ``verdict`` to every row of ``urls``.

    A written rule decides where one fits. Elsewhere a URL is blocked when it holds all tokens of
    a mined rule (``confidence``: the highest such rule's) and allowed otherwise, as are null,
    empty and unparsable URLs. Rows are neither dropped nor merged; columns of ``urls`` with one
    of the new names are replaced. Rules are tried once per distinct token set and salt, not per URL.
    """
    judged = (urls.withColumn("_url", F.col(url)).drop("host", "path", "rule", "confidence", "verdict")
              .withColumns({"host": url_parts(F.col("_url"))[0], "path": url_parts(F.col("_url"))[1]})
              .withColumns(dict(zip(("rule", "_written"), written_rule(F.col("host"), F.col("path"), rules))))
              .withColumn("_tokens", F.when(F.col("_written").isNull(), F.array_sort(url_tokens(F.col("_url"))))))
    judged = judged.withColumn("_salt", F.pmod(F.xxhash64("_url"), F.lit(SALTS)))  # many URLs may share one set
    sets = judged.where(F.size("_tokens") > 0).select("_tokens", "_salt").distinct()
    hits = (sets.select("_tokens", "_salt", F.explode("_tokens").alias("key")).join(mined, "key")
            .where(F.size(F.array_except("tokens", "_tokens")) == 0)
            .groupBy("_tokens", "_salt").agg(F.max("confidence").alias("confidence")))
    verdict = F.coalesce("_written", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow"))
    return judged.join(hits, ["_tokens", "_salt"], "left").withColumn("verdict", verdict).drop("_url", "_written", "_tokens", "_salt")

"""Accepting or rejecting web addresses by rules and, beyond them, by likeness.

Addresses that a rule judges teach two character models, one of accepted and
one of rejected addresses. Each predicts a character from up to four before it,
falling back smoothly to shorter contexts that it has seen. What no rule judges
is accepted if, per character, the first model explains it better than the
second by a margin calibrated on judged addresses kept apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloft.llm.joins import join_checked, join_measured

ALLOW, BLOCK = "allow", "block"
CONTEXT = 4
START, END = "\x02", "\x03"
ALPHABET = 256
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A verdict on a host with its subdomains, for paths that begin as the rule's; written ``host/path``."""

    verdict: str
    rule: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, rest = self.rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty for a null or an address without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1))
    rest = F.coalesce(F.substring(url, F.length(after) + 4, F.length(url)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest fitting rule, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.rule), r.rule)):
        found = F.when(r.fits(host, path), F.struct(F.lit(r.rule).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _windows(texts: DataFrame) -> DataFrame:
    """Each character of every text with the CONTEXT characters before it."""
    padded = F.concat(F.lit(START * CONTEXT), "text", F.lit(END))
    at = F.explode(F.sequence(F.lit(1), F.length(padded) - CONTEXT))
    return texts.withColumn("padded", padded).withColumn("at", at).withColumn(
        "window", F.substring(F.col("padded"), F.col("at"), F.lit(CONTEXT + 1))).drop("padded", "at")


def _orders(windows: DataFrame) -> DataFrame:
    """Every window with each of its shorter contexts, the empty one first."""
    order = F.explode(F.sequence(F.lit(0), F.lit(CONTEXT)))
    return windows.withColumn("order", order).withColumn(
        "context", F.substring(F.col("window"), CONTEXT + 1 - F.col("order"), F.col("order"))).withColumn(
        "next", F.substring("window", CONTEXT + 1, 1))


def window_ratios(judged: DataFrame, texts: DataFrame) -> DataFrame:
    """For every window of ``texts``, how much likelier its last character is among accepted addresses.

    ``judged`` has ``text`` and ``accepted``. The probability after a context
    mixes what followed it with the probability after the next shorter one, in
    the ratio of its occurrences to the different characters seen after it.
    """
    counts = _windows(judged).groupBy("window").agg(F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r"))
    grams = _orders(counts).groupBy("order", "context", "next").agg(F.sum("a").alias("a"), F.sum("r").alias("r")).checkpoint()
    contexts = grams.groupBy("order", "context").agg(
        F.sum("a").alias("all_a"), F.sum("r").alias("all_r"),
        F.count_if(F.col("a") > 0).alias("kinds_a"), F.count_if(F.col("r") > 0).alias("kinds_r"))
    asked = _orders(_windows(texts).select("window").distinct())
    known = join_checked(asked, grams, ["order", "context", "next"], "left")
    known = join_checked(known, contexts.checkpoint(), ["order", "context"], "left").fillna(0)
    steps = known.groupBy("window").agg(F.array_sort(F.collect_list(F.struct(
        "order", "a", "r", "all_a", "all_r", "kinds_a", "kinds_r"))).alias("steps"))

    def mixed(kind: str) -> Column:
        def step(p: Column, s: Column) -> Column:
            seen = s[f"all_{kind}"] + s[f"kinds_{kind}"]
            return F.when(seen > 0, (s[kind] + s[f"kinds_{kind}"] * p) / seen).otherwise(p)
        return F.aggregate("steps", F.lit(1.0 / ALPHABET), step)

    return steps.select("window", (F.log(mixed("a")) - F.log(mixed("r"))).alias("ratio"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url") -> DataFrame:
    """All rows of ``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``margin``.

    ``margin`` is null where a rule decides, else the calibrated difference of
    log-likelihoods per character; from 0 on an address is allowed. Without
    judged addresses of both kinds every such address has margin 0. Columns of
    these names in ``pages`` are replaced.
    """
    host, path = split_url(F.col(url))
    own = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict", "margin")]
    # The page's own columns travel in a struct, so that none of them can clash with those made here.
    parts = pages.select(F.struct(*own).alias("page"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("found", rule_for(F.col("host"), F.col("path"), rules)).withColumn("text", F.concat("host", "path"))
    texts = parts.groupBy("text").agg(F.first("found.verdict").alias("verdict")).withColumn(
        "apart", F.pmod(F.xxhash64("text"), F.lit(5)) == 0).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    judged = texts.where(F.col("verdict").isNotNull()).withColumn("accepted", F.col("verdict") == ALLOW)
    open_texts = texts.where(F.col("verdict").isNull() | F.col("apart"))
    ratios = window_ratios(judged.where(~F.col("apart")), open_texts).checkpoint()
    # Windows carry the address's number, not the address, which would make them grow with its square.
    averages = join_checked(_windows(open_texts).select("number", "window"), ratios, "window").groupBy("number").agg(
        F.avg("ratio").alias("score"))
    scores = open_texts.select("number", "text", "verdict").join(averages, "number").checkpoint()
    spread = {r["verdict"]: r for r in scores.where(F.col("verdict").isNotNull()).groupBy("verdict").agg(
        F.avg("score").alias("mean"), F.stddev_pop("score").alias("width")).collect()}
    margin = F.lit(0.0)
    if len(spread) == 2:
        good, bad = spread[ALLOW], spread[BLOCK]
        width = good["width"] + bad["width"]
        share = bad["width"] / width if width else 0.5
        margin = F.col("score") - (bad["mean"] + share * (good["mean"] - bad["mean"]))
    named = scores.where(F.col("verdict").isNull()).select("text", margin.alias("margin"))
    verdict = F.coalesce("found.verdict", F.when(F.col("margin") >= 0, ALLOW).otherwise(BLOCK)).alias("verdict")
    return join_measured(parts, named, "text", "left").select("page.*", "host", "path", "found.rule", verdict, "margin")

"""Filtering of web pages by rules on their addresses, in DataFrame operations alone.

Site rules name a host and the beginning of a path.  Pattern rules are regular
expressions with the words that any match must contain.  Regular expressions are slow,
so each pattern rule is filed under its rarest word in the addresses at hand; an
address looks up its own words, and only the rules found that way are run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SiteRule:
    """Fits a host and its subdomains where the path begins with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class PatternRule:
    """Fits addresses that match ``pattern``; every match contains all of ``words``."""

    verdict: str
    pattern: str
    words: tuple[str, ...]


SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)
#: Words that mark a host for betting, pharmacy, adult, spam or advertising pages.
HOST_WORDS = (
    *("bet", "bets", "betting", "bingo", "blackjack", "casino", "casinos", "gambling", "jackpot", "poker", "roulette", "slots", "sportsbook"),
    *("cialis", "pharmacy", "pharmacies", "pill", "pills", "viagra"),
    *("adult", "adults", "escort", "escorts", "hentai", "nude", "nudes", "porn", "porno", "sex", "sexy", "webcams", "xxx"),
    *("spam", "spammer", "spammers"),
    *("ads", "adserver", "adservers", "adserving", "adtrack", "banners", "popads", "popunder"),
)


def host_rule(word: str) -> PatternRule:
    """Blocks hosts with the word between dots or hyphens, but for schools and offices, ``anti-spam``, ``adult-education`` and the like."""
    spared = r"(?!-(education|learning|literacy|care)\b)(?![^/?#]*\.(edu|gov|ac)\b)"
    return PatternRule("block", rf"(?i)^[^/?#]*://([^/?#]*[.-])?(?<!anti-){word}{spared}(?=[.:/?#-]|$)", (word,))


#: Pages that hold no prose of their own: accounts, shops' carts, searches, calendars, feeds, trackers, and all of some hosts.
PATTERN_RULES = (
    PatternRule("block", r"(?i)/wp-(login|admin)\b", ("wp",)),
    PatternRule("block", r"(?i)/(user|account)s?/login\b", ("login",)),
    PatternRule("block", r"(?i)/(user|account)s?/signup\b", ("signup",)),
    PatternRule("block", r"(?i)/(user|account)s?/register\b", ("register",)),
    PatternRule("block", r"(?i)/cart/(add|checkout)\b", ("cart",)),
    PatternRule("block", r"(?i)/search/?\?(.*&)?(q|query|s)=", ("search",)),
    PatternRule("block", r"(?i)/calendar/\d{4}/\d{1,2}\b", ("calendar",)),
    PatternRule("block", r"(?i)/feed/(rss|atom)?/?$", ("feed",)),
    PatternRule("block", r"(?i)[?&]utm_source=.*[?&]?replytocom=\d+", ("utm", "source")),
    PatternRule("block", r"(?i)://(ads?|track(er|ing)?)\.[^/]+/click\b", ("click",)),
    PatternRule("block", r"(?i)://(ads?|track(er|ing)?)\.[^/]+/pixel\b", ("pixel",)),
    *map(host_rule, HOST_WORDS),
)


def _lower(value: Column) -> Column:
    return F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _words(url: str) -> Column:
    return F.array_distinct(F.split(_lower(F.coalesce(F.col(url), F.lit(""))), "[^a-z0-9]+"))


def filed_patterns(pages: DataFrame, url: str, rules: tuple[PatternRule, ...]) -> DataFrame:
    """The pattern rules, each under that of its words which the fewest rows contain."""
    rows = [(i, rule.verdict, rule.pattern, list(rule.words)) for i, rule in enumerate(rules)]
    listed = pages.sparkSession.createDataFrame(rows, "number int, decision string, pattern string, words array<string>")
    listed = listed.withColumn("word", F.explode("words")).drop("words")
    wanted = listed.select("word").distinct()
    seen = pages.select(F.explode(_words(url)).alias("word")).join(F.broadcast(wanted), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ranked = listed.join(F.broadcast(seen), "word", "left").groupBy("number", "decision", "pattern")
    return ranked.agg(F.min_by("word", F.struct(F.coalesce("n", F.lit(0)), "word")).alias("word"))


def pattern_verdict(pages: DataFrame, url: str, rules: tuple[PatternRule, ...]) -> Column:
    """The ``decision`` of the first pattern rule that matches an address, or null.

    The filed rules become a constant, in which each address looks up its words.
    """
    filed: dict[str, list[Column]] = {}
    for rule in filed_patterns(pages, url, rules).collect():  # a row for each rule
        filed.setdefault(rule["word"], []).append(F.struct(*[F.lit(rule[name]).alias(name) for name in ("number", "decision", "pattern")]))
    if not filed:
        return F.lit(None).cast("string")
    index = F.create_map(*[column for word, held in filed.items() for column in (F.lit(word), F.array(*held))])
    candidates = F.flatten(F.filter(F.transform(_words(url), lambda word: F.try_element_at(index, word)), F.isnotnull))
    return F.array_min(F.filter(candidates, lambda rule: F.rlike(F.col(url), rule["pattern"])))["decision"]


def site_rule(rules: tuple[SiteRule, ...], host: Column, path: Column) -> Column:
    """The longest site rule that fits, as a struct of ``rule`` and ``verdict``; else null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def judge_urls(
    pages: DataFrame, url: str = "url", sites: tuple[SiteRule, ...] = SITE_RULES, patterns: tuple[PatternRule, ...] = PATTERN_RULES
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest site rule that fits decides, and ``rule`` names it.  Otherwise ``rule`` is
    null and the verdict is that of the first pattern rule that matches, or ``allow``.  An
    address that is null or has no ``://`` has an empty host and path, which no site rule
    fits.  Rows are judged one by one, repeated ones too; input columns with the names of
    the four added ones are replaced.
    """
    rest = [F.col(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*rest, url_host(url).alias("host"), url_path(url).alias("path"), pattern_verdict(pages, url, patterns).alias("__decision"))
    judged = judged.withColumn("__site", site_rule(sites, F.col("host"), F.col("path")))
    return judged.select(*rest, "host", "path", F.col("__site.rule").alias("rule"), F.coalesce("__site.verdict", "__decision", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path and verdict."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url"), "url").drop("url")

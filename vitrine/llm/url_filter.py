"""Allow or block URLs by rules, and by a model where no rule fits.

The model is a gradient-boosted forest on lexical features of the URL: lengths,
depth, digits, entropy, parameters, its words, and how often other URLs of the same
suffix are blocked. It learns from the URLs that the rules decide. Everything runs as
DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.common import cut_lineage

#: Numbers that the words of a URL are hashed to.
WORD_BUCKETS = 256
#: Most labelled URLs that the forest is fitted on.
FIT_ROWS = 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = (
    "host_length", "path_length", "url_length", "depth", "labels", "digit_ratio", "host_digits",
    "hyphens", "entropy", "parameters", "suffix_share",
)


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, and for paths that begin alike."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _longest_rule(rules: list[Rule], value: str) -> Column:
    """The name or verdict of the longest rule that fits ``host`` and ``path``; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        found = F.when(rule.fits(F.col("host"), F.col("path")), F.lit(getattr(rule, value))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    characters = F.filter(F.split(text, ""), lambda c: c != "")
    size = F.size(characters)

    def bits(character: Column) -> Column:
        share = F.size(F.filter(characters, lambda c: c == character)) / size
        return -share * F.log2(share)

    return F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda total, c: total + bits(c))


def _lexical(urls: DataFrame) -> DataFrame:
    """Add the features that need nothing but the URL."""
    url = F.coalesce(F.col("url"), F.lit(""))
    digits = F.length(url) - F.length(F.translate(url, "0123456789", ""))
    counted = {
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "url_length": F.length(url),
        "depth": F.size(F.split("path", "/")),
        "labels": F.size(F.split("host", r"\.")),
        "digit_ratio": digits / F.greatest(F.length(url), F.lit(1)),
        "host_digits": F.length("host") - F.length(F.translate("host", "0123456789", "")),
        "hyphens": F.length("host") - F.length(F.translate("host", "-", "")),
        "entropy": _entropy(F.col("host")),
        "parameters": F.size(F.split(url, "[?&]")) - 1,
    }
    counted = {name: value.cast("double") for name, value in counted.items()}
    words = F.filter(F.split(F.concat_ws("/", "host", "path"), "[^\\p{L}\\p{N}]+"), lambda word: word != "")
    return urls.withColumns({**counted, "suffix": F.substring_index("host", ".", -2), "words": words})


class UrlModel:
    """A forest that tells blocked from allowed URLs, fitted on rows of :func:`_lexical` with a 0/1 ``label``."""

    def __init__(self, known: DataFrame) -> None:
        # At most one row for each labelled URL.
        self._suffixes = cut_lineage(known.groupBy("suffix").agg(F.sum("label").alias("blocked"), F.count(F.lit(1)).alias("urls")))
        self._words = HashingTF(numFeatures=WORD_BUCKETS, binary=True, inputCol="words", outputCol="word_buckets")
        self._assemble = VectorAssembler(inputCols=[*FEATURES, "word_buckets"], outputCol="features")
        # A label in its own suffix's share would give itself away, so each tenth takes its shares from the others.
        tenth = Window.partitionBy("suffix", F.pmod(F.xxhash64("url"), F.lit(10)))
        own = known.withColumns({"_blocked": F.sum("label").over(tenth), "_urls": F.count(F.lit(1)).over(tenth)})
        learned = self._features(own, F.col("_blocked"), F.col("_urls")).select("features", "label")
        self._forest = GBTClassifier(maxDepth=4, maxIter=10, seed=7).fit(learned.coalesce(4))

    def _features(self, urls: DataFrame, own: Column, count: Column) -> DataFrame:
        share = F.coalesce((F.col("blocked") - own + 1) / (F.col("urls") - count + 2), F.lit(0.5))
        joined = urls.join(F.broadcast(self._suffixes), "suffix", "left").withColumn("suffix_share", share)
        return self._assemble.transform(self._words.transform(joined))

    def judge(self, urls: DataFrame) -> DataFrame:
        """Add ``prediction``: 1 for a URL to block, else 0."""
        return self._forest.transform(self._features(urls, F.lit(0), F.lit(0)))


def _decided(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """The pages' URLs with their features, and the rule and verdict where one fits."""
    return _lexical(
        pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .withColumns({"rule": _longest_rule(rules, "name"), "decided": _longest_rule(rules, "verdict")})
    )


def labelled_urls(urls: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` URLs that rules decide, with ``label`` 1 where they block: the lowest by a hash of the URL."""
    return cut_lineage(
        urls.where("decided is not null")
        .select("url", "suffix", "words", *FEATURES[:-1], (F.col("decided") == "block").cast("double").alias("label"))
        .orderBy(F.xxhash64("url"), "url")
        .limit(rows)
    )


def judge_urls(pages: DataFrame, rules: list[Rule], rows: int = FIT_ROWS) -> DataFrame:
    """Give each (page_id, url) row its ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits decides; ``rule`` is null where none fits, and
    the model's verdict stands. A null URL, or one without ``://``, has an empty
    host and path. The forest is fitted on at most ``rows`` URLs that rules
    decide; if those have one verdict only, it is everyone's (``allow`` without
    any). Repeated rows are judged each; other columns are ignored.
    """
    judged = _decided(pages, rules)
    known = labelled_urls(judged, rows)
    seen = {r["label"] for r in known.select("label").distinct().collect()}
    found = ["page_id", "host", "path", "rule"]
    if len(seen) < 2:
        only = "block" if seen == {1.0} else "allow"
        return judged.select(*found, F.coalesce("decided", F.lit(only)).alias("verdict"))
    model = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return UrlModel(known).judge(judged).select(*found, F.coalesce("decided", model).alias("verdict"))

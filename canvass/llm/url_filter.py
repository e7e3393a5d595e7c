"""Allow or block pages by their URLs: stated rules first, boosted trees for the rest.

A rule names a host and a path. It covers that host and its subdomains where
the page's path starts with the rule's; the longest rule that fits decides.
URLs that a rule decides are the labelled ones. Gradient-boosted trees learn
from lexical features of a sample of them, and judge the URLs that no rule
covers. Everything runs as DataFrame expressions in the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEXICAL = ("url_length", "host_length", "path_length", "host_labels", "path_depth", "digit_ratio", "sign_ratio",
           "entropy", "parameters", "has_fragment", "suffix_share", "suffix_block_share", "section_block_share")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path; both empty if the URL is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def longest_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of the rules (``host/path``) that covers a URL, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, section = rule.partition("/")
        covers = ((host == name) | host.endswith("." + name)) & path.startswith("/" + section)
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Bits per character, from how much shorter the text is without each of its characters."""
    n = F.length(text)
    counts = F.transform(F.filter(F.array_distinct(F.split(text, "")), lambda c: c != ""),
                         lambda c: (n - F.length(F.replace(text, c, F.lit("")))).cast("double"))
    return F.when(n > 0, F.log2(n) - F.aggregate(counts, F.lit(0.0), lambda s, c: s + c * F.log2(c)) / n).otherwise(0.0)


def lexical_features(pages: DataFrame) -> DataFrame:
    """Add the features that a URL's own text gives, and the keys of its suffix and section."""
    url = F.coalesce("url", F.lit(""))
    n = F.greatest(F.length(url), F.lit(1))
    without = lambda pattern: F.length(F.regexp_replace(url, pattern, ""))
    return pages.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "host_labels": F.length("host") - F.length(F.translate("host", ".", "")),
        "path_depth": F.length("path") - F.length(F.translate("path", "/", "")),
        "digit_ratio": (F.length(url) - without("[0-9]")) / n, "sign_ratio": without("[A-Za-z0-9]") / n,
        "entropy": entropy(url), "parameters": F.length(url) - without("[?&]"),
        "has_fragment": F.contains(url, F.lit("#")).cast("int"),
        "suffix": F.substring_index("host", ".", -2), "section": F.substring_index(F.substring_index("path", "/", 2), "/", -1)})


def judge_urls(pages: DataFrame, rules: dict[str, str], training_rows: int = 20_000, trees: int = 10, depth: int = 3) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of every row.

    ``rules`` maps ``host/path`` to a verdict. About ``training_rows``
    labelled URLs, drawn by hash, train the trees; statistics of suffixes (the
    last two labels of a host) and first path sections cover all rows.

    Null URLs have an empty host and path and are judged like others. Repeated
    rows keep a row each. If the rules label no URL, or give all the same
    verdict, so do the trees (``allow`` without any). Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    read = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map().cast("map<string,string>")
    read = read.withColumn("rule", longest_rule(F.col("host"), F.col("path"), list(rules)))
    read = lexical_features(read.withColumn("stated", verdicts[F.col("rule")]))
    blocked = (F.col("stated") == "block").cast("double")

    # one half of the labelled URLs gives the statistics, the other the examples
    half = F.pmod(F.xxhash64("url"), F.lit(2)) == 0
    grouped = read.groupBy("suffix", "section").agg(
        F.count("*").alias("n"), F.count(F.when(half, F.col("stated"))).alias("labelled"),
        F.sum(F.when(half, blocked)).alias("blocked"), F.count("stated").alias("all_labelled"), F.sum(blocked).alias("all_blocked"))
    total = grouped.agg(F.sum("n"), F.sum("all_labelled"), F.sum("all_blocked")).first()
    rows, labelled, n_blocked = (x or 0 for x in total)
    result = ["page_id", "url", "host", "path", "rule"]
    if not 0 < n_blocked < labelled:
        return read.select(*result, F.coalesce("stated", F.lit("block" if n_blocked else "allow")).alias("verdict"))
    share = lambda: (F.coalesce(F.sum("blocked"), F.lit(0)) + 2 * n_blocked / labelled) / (F.sum("labelled") + 2)
    suffixes = grouped.groupBy("suffix").agg((F.sum("n") / rows).alias("suffix_share"), share().alias("suffix_block_share"))
    sections = grouped.groupBy("section").agg(share().alias("section_block_share"))
    featured = read.join(suffixes, "suffix").join(sections, "section")
    assembled = VectorAssembler(inputCols=list(LEXICAL), outputCol="features").transform(featured)
    drawn = F.pmod(F.xxhash64("url", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * min(1.0, 2 * training_rows / labelled))
    examples = assembled.where(F.col("stated").isNotNull() & ~half & drawn).select("features", blocked.alias("label"))
    if examples.select("label").distinct().count() < 2:
        return read.select(*result, F.coalesce("stated", F.lit("block" if 2 * n_blocked > labelled else "allow")).alias("verdict"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7, maxBins=32).fit(examples)
    judged = model.transform(assembled)
    return judged.select(*result, F.coalesce("stated", F.when(F.col("prediction") > 0.5, "block").otherwise("allow")).alias("verdict"))

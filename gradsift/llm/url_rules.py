"""Allow and block rules for urls, as in lists of unsafe sites.

A rule is a host and the start of a path; it covers the host with all its subdomains. Every url is
expanded into the host suffixes and path starts that a rule could name, so rules are found by an
equi-join, whatever their number: first on a short hash prefix, then on the full digest.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradsift.llm.rows import pack

#: Hexadecimal digits of the digest that rules and urls are joined on.
PREFIX_DIGITS = 8


def _lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in
    lower case, then up to ``?``, ``#`` or the end. A null url and one without ``://`` give two
    empty texts."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return _lower(part(1)), part(2)


def _host_suffixes(host: Column, most: int) -> Column:
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))),
                       lambda n: F.array_join(F.slice(labels, -n, n), "."))


def _path_starts(path: Column, most_slashes: int, rests: list[int]) -> Column:
    """The starts that end at one of the first slashes, or one of ``rests`` characters after it."""
    pieces = F.split(path, "/", -1)

    def starts(slashes: Column) -> Column:
        folder = F.when(slashes > 0, F.concat(F.array_join(F.slice(pieces, 1, slashes), "/"), F.lit("/")))
        piece = F.get(pieces, slashes)
        fitting = F.filter(F.lit(rests), lambda n: n <= F.length(piece))
        return F.transform(fitting, lambda n: F.concat(F.coalesce(folder, F.lit("")),
                                                       F.substring(piece, F.lit(1), n)))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.least(F.size(pieces) - 1, F.lit(most_slashes))),
                                 starts))


def judge_urls(df: DataFrame, url: str, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Each row of ``df`` as ``input_row``, with host, path, rule and verdict of its url.

    ``rules`` has host, path and verdict (``allow`` or ``block``). The longest rule that fits
    decides; of equally long ones the one with the longer host, of equal ones a block. Without a
    fitting rule, as for null urls and urls without a host, ``rule`` is null and the verdict is
    ``default``. A rule's null path is empty; rules without a host or verdict are ignored. An
    empty table gives no rows, repeated rows stay.
    """
    host, path = url_parts(df[f"`{url}`"])
    rows = pack(df, host=host, path=path)
    rules = (rules.where("host != '' AND verdict IS NOT NULL")
             .select(_lower(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"),
                     "verdict"))
    rule = F.concat("rule_host", "rule_path")
    most_labels, most_slashes, rests = rules.agg(
        F.max(F.size(F.split("rule_host", r"\.", -1))),
        F.max(F.size(F.split("rule_path", "/", -1)) - 1),
        F.collect_set(F.length(F.substring_index("rule_path", "/", -1)))).head()
    if not rests:
        return rows.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    digest = F.sha2(rule, 256)
    rules = rules.select(F.left(digest, F.lit(PREFIX_DIGITS)).alias("prefix"), digest.alias("rule_digest"),
                         rule.alias("rule"), "rule_host", "verdict")

    # Every different place is judged once, so a site that holds a third of all urls costs little.
    places = rows.where("host != ''").select("host", "path").distinct()
    named = (places.withColumn("suffix", F.explode(_host_suffixes(F.col("host"), most_labels)))
             .withColumn("start", F.explode(_path_starts(F.col("path"), most_slashes, sorted(rests))))
             .select("host", "path", F.sha2(F.concat("suffix", "start"), 256).alias("digest")))
    hits = (named.withColumn("prefix", F.left("digest", F.lit(PREFIX_DIGITS))).join(rules, "prefix")
            .where("digest = rule_digest"))
    order = F.struct(F.length("rule"), F.length("rule_host"), F.col("verdict") == "block")
    best = hits.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), order).alias("best"))
    return rows.join(best, ["host", "path"], "left").select(
        "input_row", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))

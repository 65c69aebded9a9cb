"""URL filter: host and path rules, then character language models.

Rules decide what they cover. Every other URL is judged by two character models,
one of accepted and one of rejected URLs: the difference of their log-likelihoods
for each character, compared with a threshold calibrated on URLs they have not seen.
The models read what the rules do not look at. Else they would only learn the rules'
own host endings and path starts, and reject whatever lacks an accepted ending. For
the same reason no site is judged by a model that has learned from its own URLs.

The models are of variable order. A character is predicted from the three before
it, smoothed with its prediction from two, one and none. The model table stores
what each longer context changes in the log-ratio; a URL's score is the plain sum
over the character groups it contains, so scoring is one join and one sum.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from postlens.llm.common import ascii_lower, stored
from postlens.operators.broadcast import broadcast_if_small

ORDER = 4
#: Weight of the shorter context's prediction, in characters seen.
SMOOTHING = 2.0
#: Characters a URL may hold, for the prediction without any context.
ALPHABET = 128
#: Model rows (a text of up to four characters and a number) that may be broadcast.
BROADCAST_ROWS = 1_000_000


class Rule(NamedTuple):
    """Covers ``host`` with its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    url, pattern = F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return ascii_lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def ruled(pages: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """page_id, host, path, rule and the rule's verdict; the longest rule wins, none gives null."""
    host, path = host_and_path(F.col("url"))
    df = pages.select("page_id", host.alias("host"), path.alias("path"))
    fits = [F.when(((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    best = F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))
    return df.withColumn("best", best).select("page_id", "host", "path", "best.rule", "best.verdict")


def unruled(host: Column, path: Column, rules: list[Rule] = RULES) -> Column:
    """What the models read of a URL: the parts of host and path that no rule looks at.

    The top-level domain and the host labels that rules name are left out, and as many
    folders at the start of the path as the longest path of a rule has.
    """
    named = sorted({label for r in rules for label in r.host.split(".")})
    labels = F.split(host, r"\.")
    labels = F.slice(labels, F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1)))
    if named:
        labels = F.filter(labels, lambda label: ~label.isin(named))
    folders = max((r.path.strip("/").count("/") + 1 for r in rules if r.path.strip("/")), default=0)
    text = F.concat(F.array_join(labels, "."), F.regexp_replace(path, rf"^(?:/[^/]*(?=/)){{0,{folders}}}", ""))
    return F.translate(text, "\x02\x03", "")


def _grams(text: Column) -> Column:
    """All runs of one to ORDER characters of a text between two marks."""
    marked = F.concat(F.lit("\x02"), text, F.lit("\x03"))
    return F.flatten(F.transform(F.sequence(F.lit(1), F.length(marked)), lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(ORDER), F.length(marked) - i + 1)), lambda n: F.substring(marked, i, n))))


def train(urls: DataFrame) -> DataFrame:
    """Model table (gram, gain) of ``urls`` (url, n, accepted): distinct texts with their counts.

    ``gain`` is the log-ratio of a character after its context, accepted against
    rejected, less the same after the context's last part; less what the context
    brought along for unseen characters, plus what this group brings along. The empty
    group has what every character brings.
    """
    counts = (urls.select("n", "accepted", F.explode_outer(_grams(F.col("url"))).alias("gram")).groupBy("gram")
              .agg(F.sum(F.when(F.col("accepted"), F.col("n")).otherwise(0)).alias("yes"),
                   F.sum(F.when(F.col("accepted"), 0).otherwise(F.col("n"))).alias("no")))
    counts = stored(counts, "url-grams")
    total = counts.filter(F.length("gram") == 1).agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))

    def unseen(yes: str, no: str) -> Column:
        """Change of the log-ratio by a character that never followed a context with these counts."""
        return F.log((F.coalesce(no, F.lit(0)) + SMOOTHING) / (F.coalesce(yes, F.lit(0)) + SMOOTHING))

    # Nothing follows the mark at the end or a group of full length.
    brings = F.when((F.length("gram") < ORDER) & ~F.col("gram").endswith("\x03"), unseen("yes", "no")).otherwise(0.0)

    def share(seen: str, context: str, shorter: Column) -> Column:
        return (F.col(seen) + SMOOTHING * shorter) / (F.col(context) + SMOOTHING)

    level = (counts.filter(F.length("gram") == 1).crossJoin(F.broadcast(total))  # total is one row
             .select("gram", share("yes", "all_yes", F.lit(1 / ALPHABET)).alias("p_yes"),
                     share("no", "all_no", F.lit(1 / ALPHABET)).alias("p_no"),
                     (brings - unseen("all_yes", "all_no")).alias("change"))
             .withColumn("ratio", F.log("p_yes") - F.log("p_no"))
             .withColumn("gain", F.col("ratio") + F.col("change")))
    levels = [level]
    for n in range(2, ORDER + 1):
        context = counts.filter(F.length("gram") == n - 1).select(
            F.col("gram").alias("context"), F.col("yes").alias("all_yes"), F.col("no").alias("all_no"))
        shorter = level.select(F.col("gram").alias("shorter"), F.col("p_yes").alias("s_yes"),
                               F.col("p_no").alias("s_no"), F.col("ratio").alias("s_ratio"))
        level = (counts.filter(F.length("gram") == n)
                 .withColumn("context", F.substring("gram", 1, n - 1)).withColumn("shorter", F.substring("gram", 2, n))
                 .join(context, "context").join(shorter, "shorter")
                 .select("gram", share("yes", "all_yes", F.col("s_yes")).alias("p_yes"),
                         share("no", "all_no", F.col("s_no")).alias("p_no"), "s_ratio",
                         (brings - unseen("all_yes", "all_no")).alias("change"))
                 .withColumn("ratio", F.log("p_yes") - F.log("p_no"))
                 .select("gram", "p_yes", "p_no", "ratio",
                         (F.col("ratio") - F.col("s_ratio") + F.col("change")).alias("gain")))
        levels.append(level)
    model = total.select(F.lit("").alias("gram"), unseen("all_yes", "all_no").alias("gain"))
    for level in levels:
        model = model.union(level.select("gram", "gain"))
    return stored(model, "url-model")


def score(urls: DataFrame, model: DataFrame) -> DataFrame:
    """url and its log-likelihood difference for each character; above 0 looks accepted."""
    grams = urls.select("url", F.explode_outer(_grams(F.col("url"))).alias("gram"))
    every = model.filter("gram = ''").select(F.col("gain").alias("every"))  # one row
    return (grams.join(broadcast_if_small(model, BROADCAST_ROWS), "gram", "left").groupBy("url")
            .agg((F.coalesce(F.sum("gain"), F.lit(0.0)) / (F.length("url") + 2)).alias("changes"))
            .crossJoin(F.broadcast(every)).select("url", (F.col("changes") + F.col("every")).alias("score")))


def judge(pages: DataFrame, rules: list[Rule] = RULES, lost_share: float = 0.01) -> DataFrame:
    """page_id, host, path, rule, score and verdict (allow or block) of every page.

    The models learn from the URLs that a rule decides: one pair of models from each half
    of the sites, which scores the other half. A URL is blocked if its score looks
    rejected, is below all but ``lost_share`` of the accepted URLs, and is below the
    highest ``lost_share`` of the rejected ones. If either kind is missing, no URL is blocked by its score. Null
    and empty URLs have an empty host and path. Other columns are ignored, and each input
    row gives one row.
    """
    known = ruled(pages, rules)
    known = known.withColumn("url", unruled(F.col("host"), F.col("path"), rules))
    urls = stored(known.groupBy("url", (F.col("verdict") == "allow").alias("accepted"))
                  .agg(F.count(F.lit(1)).alias("n")), "urls")
    labelled = urls.filter(F.col("accepted").isNotNull())
    site = F.regexp_extract("url", r"([^./]*)(?:/|$)", 1)
    half = F.pmod(F.xxhash64(site), F.lit(2))
    texts = urls.select("url").distinct()
    first, second = (score(texts.filter(half == k), train(labelled.filter(half != k))) for k in (0, 1))
    scores = stored(first.union(second), "url-scores")
    worst, best = (labelled.join(scores, "url").agg(
        F.percentile_approx(F.when(F.col("accepted"), F.col("score")), lost_share, 10_000),
        F.percentile_approx(F.when(~F.col("accepted"), F.col("score")), 1 - lost_share, 10_000)).first())
    limit = None if worst is None or best is None else min(worst, best, 0.0)
    blocked = F.col("score") < limit if limit is not None else F.lit(False)
    return (known.join(scores, "url", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "score"))

"""URL filter: host and path rules, and a character language model for all other URLs.

URLs that a rule allows or blocks train two smoothed, variable-order Markov models.
The mean log-likelihood difference per character, against a threshold calibrated on
rule-judged URLs that were held out, decides the rest.  Everything runs as DataFrame
operations on distinct URLs and on the table of distinct character runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.workspace import cut

#: Characters per run: one that is predicted and those before it.
ORDER = 5
#: Characters that an unseen one is drawn from.
ALPHABET = 256
#: Runs up to this number are broadcast; a larger table is joined by a shuffle.
BROADCAST_RUNS = 1 << 20
#: (verdict, rule): a host, then the beginning of a path.
RULES = (
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host after the first ``://``, and the path behind it; empty without one."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """Struct of the verdict and text of the longest rule that fits, else null."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def _runs(url: Column) -> Column:
    """Every run of ``ORDER`` characters; the first characters follow a start mark."""
    padded = F.concat(F.lit("\x02" * (ORDER - 1)), url)
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(url), F.lit(1))), lambda i: F.substring(padded, i, F.lit(ORDER)))


def run_ratios(runs: DataFrame) -> DataFrame:
    """``(run, ratio)``: log-likelihood difference of each run's last character.

    ``runs`` has ``run`` and its counts ``allow`` and ``block``.  Shorter contexts
    smooth longer ones by the number of characters seen after them.
    """
    below = None
    for order in range(1, ORDER + 1):
        own = runs.groupBy(F.right("run", F.lit(order)).alias("run")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        own = own.withColumn("context", F.left("run", F.lit(order - 1)))
        seen = own.groupBy("context").agg(*[
            x for v in ("allow", "block")
            for x in (F.sum(v).alias(f"{v}_n"), F.count(F.when(F.col(v) > 0, 1)).alias(f"{v}_kinds"))])
        rows = own.join(seen, "context")
        if below is None:
            rows = rows.withColumns({f"{v}_below": F.lit(1.0 / ALPHABET) for v in ("allow", "block")})
        else:
            rows = rows.withColumn("shorter", F.right("run", F.lit(order - 1))).join(below, "shorter")
        chance = {
            v: F.when(F.col(f"{v}_n") == 0, F.col(f"{v}_below")).otherwise(
                (F.col(v) + F.col(f"{v}_kinds") * F.col(f"{v}_below")) / (F.col(f"{v}_n") + F.col(f"{v}_kinds")))
            for v in ("allow", "block")
        }
        below = cut(rows.select(F.col("run").alias("shorter"), *[c.alias(f"{v}_below") for v, c in chance.items()]))
    return below.select(F.col("shorter").alias("run"), (F.log("allow_below") - F.log("block_below")).alias("ratio"))


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``pages`` with a struct column ``judged``: ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The longest fitting rule decides; without one, the score against the calibrated
    threshold does.  A null or empty URL has no score and is blocked; if the rules
    allow or block no URL at all, every other one is allowed.  Repeated URLs are
    scored once.
    """
    host, path = host_and_path(F.col("url"))
    urls = cut(
        pages.select(F.col(url).alias("url")).where(F.length(url) > 0).distinct()
        .withColumn("known", matching_rule(host, path, rules)["verdict"])
        .withColumn("held", F.crc32(F.col("url").cast("binary")) % 5 == 0)
    )
    spelled = urls.withColumn("run", F.explode(_runs(F.col("url"))))
    counted = lambda v: F.count(F.when((F.col("known") == v) & ~F.col("held"), 1)).alias(v)
    runs = cut(spelled.groupBy("run").agg(counted("allow"), counted("block")))
    ratios = run_ratios(runs)
    if runs.count() <= BROADCAST_RUNS:
        ratios = F.broadcast(ratios)
    scores = cut(spelled.join(ratios, "run").groupBy("url", "known", "held").agg(F.avg("ratio").alias("score")))
    spread = {r["known"]: r for r in scores.where("held and known is not null").groupBy("known").agg(
        F.avg("score").alias("mean"), F.coalesce(F.stddev_pop("score"), F.lit(0.0)).alias("spread")).collect()}
    if len(spread) == 2:
        a, b = spread["allow"], spread["block"]
        width = a["spread"] + b["spread"]
        threshold = (a["mean"] * b["spread"] + b["mean"] * a["spread"]) / width if width else (a["mean"] + b["mean"]) / 2
    else:
        threshold = 0.0 if len(spread) else float("-inf")
    host, path = host_and_path(F.coalesce(F.col(url), F.lit("")))
    fitted = matching_rule(host, path, rules)
    rest = F.when(F.col("__score") >= threshold, "allow").otherwise("block")
    judged = F.struct(
        host.alias("host"), path.alias("path"), fitted["rule"].alias("rule"),
        F.coalesce(fitted["verdict"], rest).alias("verdict"), F.col("__score").alias("score"))
    lookup = scores.select(F.col("url").alias("__url"), F.col("score").alias("__score"))
    return pages.join(lookup, F.col(url) == F.col("__url"), "left").withColumn("judged", judged).drop("__url", "__score")

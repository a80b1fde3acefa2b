"""Filter page captures by dated URL lists, as the lists stood when each page was fetched.

A list entry blocks, allows or drops a pattern from a date on. Entries become
validity intervals, and every capture is joined with the intervals of its own
patterns that hold at its fetch time. Of these, the most specific one decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK, ALLOW, DROP = "block", "allow", "drop"


def patterns_of(url: Column) -> Column:
    """The patterns that cover a URL, most specific first.

    These are its host with ever shorter paths, then its parent domains:
    ``a.b.org/x/y, a.b.org/x, a.b.org, b.org, org``. Scheme, port, user, query
    and fragment don't count, and the host is in lower case.
    """
    bare = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#][\s\S]*$", "")
    authority = F.regexp_extract(bare, r"^[^/]*", 0)
    host = F.lower(F.regexp_replace(authority, r"^.*@|:[0-9]*$", ""))
    steps = F.array_remove(F.split(F.substring(bare, F.char_length(authority) + 1, F.char_length(bare)), "/"), "")
    paths = F.transform(F.reverse(F.sequence(F.lit(0), F.size(steps))), lambda n: F.concat_ws(
        "/", F.array(host), F.slice(steps, 1, n)))
    labels = F.split(host, r"\.")
    parents = F.when(F.size(labels) > 1, F.transform(F.sequence(F.lit(2), F.size(labels)), lambda n: F.array_join(
        F.slice(labels, n, F.size(labels)), "."))).otherwise(F.array().cast("array<string>"))
    return F.when(F.length(host) > 0, F.concat(paths, parents))


def intervals(entries: DataFrame) -> DataFrame:
    """``pattern, action, since, until`` from entries ``pattern, action, listed_at``; ``until`` is null while an entry holds.

    Of entries for one pattern and moment, blocking wins over allowing, and that
    over dropping. Entries without a pattern, a date or a known action are left
    out. The next entry is sought within a month first, then among the months, so
    a pattern with very many entries is spread over tasks. Patterns are brought into
    the form that URLs have (see :func:`patterns_of`), so ``http://A.org:80/x/``
    lists the same as ``a.org/x``.
    """
    pattern = F.get(patterns_of(F.trim("pattern")), F.lit(0))
    rank = F.array_position(F.array(F.lit(DROP), F.lit(ALLOW), F.lit(BLOCK)), F.col("action"))
    states = (entries.select(pattern.alias("pattern"), rank.alias("rank"), "action",
                             F.col("listed_at").cast("timestamp").alias("since"))
              .where("pattern is not null and since is not null and rank > 0")
              .groupBy("pattern", "since").agg(F.max_by("action", "rank").alias("action"))
              .withColumn("month", F.trunc("since", "month")))
    months = states.groupBy("pattern", "month").agg(F.min("since").alias("first")).withColumn(
        "later", F.lead("first").over(Window.partitionBy("pattern").orderBy("month")))
    following = F.lead("since").over(Window.partitionBy("pattern", "month").orderBy("since"))
    return (states.withColumn("next", following).join(months, ["pattern", "month"])
            .select("pattern", "action", "since", F.coalesce("next", "later").alias("until")).where(F.col("action") != DROP))


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``allowed``, and the ``list_pattern`` and ``listed_since`` that decided, to every capture.

    A capture that no active entry covers is allowed, and so is one without a URL
    or fetch time. Equal captures are judged once. Captures and intervals meet by
    pattern and month, so a host with very many captures is spread over tasks.
    """
    made = ("allowed", "list_pattern", "listed_since")
    captures = captures.drop(*made)
    month = lambda c: F.trunc(c, "month")
    seen = (captures.select(F.col(url).alias("__url"), F.col(fetched_at).cast("timestamp").alias("__at"))
            .where("__url is not null and __at is not null").distinct())
    wanted = seen.select("*", F.posexplode(patterns_of(F.col("__url"))).alias("depth", "pattern")).withColumn("month", month("__at"))
    span = seen.agg(month(F.min("__at")).alias("from"), month(F.max("__at")).alias("to"))  # one row
    held = intervals(entries).join(F.broadcast(span)).withColumns({
        "low": F.greatest(month("since"), "from"), "high": F.least(month(F.coalesce("until", F.col("to").cast("timestamp"))), "to")})
    held = held.where("low <= high").select("pattern", "action", "since", "until", F.explode(
        F.sequence("low", "high", F.expr("interval 1 month"))).alias("month"))
    hits = wanted.join(held, ["pattern", "month"]).where("since <= __at and (until is null or __at < until)")
    verdicts = hits.groupBy("__url", "__at").agg(F.min(F.struct("depth", "action", "pattern", "since")).alias("hit"))
    return (captures.withColumn("__when", F.col(fetched_at).cast("timestamp"))
            .join(verdicts, (F.col(url) == F.col("__url")) & (F.col("__when") == F.col("__at")), "left")
            .select(*captures.columns, (F.coalesce("hit.action", F.lit(ALLOW)) == ALLOW).alias("allowed"),
                    F.col("hit.pattern").alias("list_pattern"), F.col("hit.since").alias("listed_since")))

"""Judge web captures by the host lists that were in force when they were fetched.

List entries are dated: an entry holds from its date until the next entry for the same host name. A capture
is matched with the entries for its host and every parent domain, and the most specific one decides.
Intervals and captures meet on host name and month, which spreads a host with very many captures over time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: str) -> Column:
    """Lower-case host name of a URL, without user, port or final dot; null where there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    host = F.regexp_replace(host, r"\.+$", "")
    return F.when(host != "", host)


def validity(entries: DataFrame) -> DataFrame:
    """host, action, since and until (null: still in force) of every entry.

    Entries need host, action ('block' or 'allow') and since. Where several share host and instant, 'block'
    wins. Entries with a null field are ignored.
    """
    dated = entries.select(F.regexp_replace(F.lower(F.trim("host")), r"^\.+|\.+$", "").alias("host"), "action", "since").dropna()
    single = dated.groupBy("host", "since").agg(F.max("action").alias("action"))
    return single.withColumn("until", F.lead("since").over(Window.partitionBy("host").orderBy("since")))


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """page_id, url, fetched_at, host, verdict and the deciding entry (listed_host, listed_since) of every capture.

    Captures need page_id, url and fetched_at. Without an entry in force, and for a null or malformed URL or a
    null fetch time, the verdict is 'allow' and the entry null. Repeated rows are judged alike and all
    returned; an empty table gives no rows.
    """
    month = lambda c: F.year(c) * 12 + F.month(c)
    span = captures.agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))  # one row
    held = validity(entries).join(F.broadcast(span)).where("since <= last AND (until IS NULL OR until > first)")
    months = F.sequence(F.greatest(month("since"), month("first")), F.least(month(F.coalesce("until", "last")), month("last")))
    held = held.select(F.col("host").alias("listed_host"), "action", F.col("since").alias("listed_since"), "until", F.explode(months).alias("month"))
    parts = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    named = captures.select("page_id", "url", "fetched_at", host_of("url").alias("host"), month("fetched_at").alias("fetched_month"))
    tried = named.select("*", F.posexplode_outer(parents).alias("depth", "name"))
    in_force = (F.col("name") == F.col("listed_host")) & (F.col("fetched_month") == F.col("month")) & (F.col("fetched_at") >= F.col("listed_since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    found = F.when(F.col("listed_host").isNotNull(), F.struct((-F.col("depth")).alias("rank"), "action", "listed_host", "listed_since"))
    copies = F.count_if(F.coalesce("depth", F.lit(0)) == 0)
    best = tried.join(held, in_force, "left").groupBy("page_id", "url", "fetched_at", "host").agg(F.max(found).alias("entry"), copies.cast("int").alias("copies"))
    repeated = best.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("page_id", "url", "fetched_at", "host", F.coalesce("entry.action", F.lit("allow")).alias("verdict"), "entry.listed_host", "entry.listed_since")

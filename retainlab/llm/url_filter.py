"""Filter captures of web pages by lists whose entries come and go.

Dated additions and removals of list entries become intervals of validity. Each capture is then judged by
the entries that were active when it was fetched: an as-of join on the host and all of its parent domains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and final dot; null where there is none."""
    found = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.regexp_replace(found, r"\.$", ""), F.lit(""))


def domains(name: Column) -> Column:
    """The host and each of its parent domains, down to the last label."""
    labels = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity(changes: DataFrame) -> DataFrame:
    """(domain, category, since, until) from dated changes (domain, category, at, listed).

    An entry is active from the time it is listed up to, but not at, the next change that removes it; an
    entry that is never removed has no ``until``. Repeated changes count once. Of changes at the same time
    the removal counts. Rows without a domain or a time are ignored.
    """
    known = changes.where("domain is not null and at is not null").groupBy(F.lower("domain").alias("domain"), "category", "at").agg(F.min("listed").alias("listed"))
    order = Window.partitionBy("domain", "category").orderBy("at")
    turns = known.withColumn("was", F.lag("listed").over(order)).where(~F.col("was").eqNullSafe(F.col("listed")))
    return turns.withColumn("until", F.lead("at").over(order)).where("listed").select("domain", "category", F.col("at").alias("since"), "until")


def judge(captures: DataFrame, changes: DataFrame, id_col: str = "page_id") -> DataFrame:
    """One row per capture (id, url, fetched_at): the id, host, ``blocked``, and the ``categories`` and
    ``matches`` (domains) of the entries active at that time.

    Hosts are judged once per host and moment of change, not once per capture: the entries of each host
    are joined first and captures are compared with that short list. A capture without host or time is not
    blocked. Repeated rows stay.
    """
    rows = captures.select(F.col(id_col).alias("id"), host(F.col("url")).alias("host"), "fetched_at")
    hosts = rows.where("host is not null").select("host").distinct()
    entries = (
        hosts.select("host", F.explode(domains(F.col("host"))).alias("domain")).join(validity(changes), "domain")
        .groupBy("host").agg(F.sort_array(F.collect_set(F.struct("domain", "category", "since", "until"))).alias("entries"))
    )
    active = F.filter("entries", lambda e: (e["since"] <= F.col("fetched_at")) & (e["until"].isNull() | (F.col("fetched_at") < e["until"])))
    found = rows.join(entries, "host", "left").withColumn("active", F.coalesce(active, F.expr("cast(array() as array<struct<domain:string,category:string,since:timestamp,until:timestamp>>)")))
    return found.select(
        F.col("id").alias(id_col), "host", (F.size("active") > 0).alias("blocked"),
        F.array_distinct(F.col("active.category")).alias("categories"), F.array_distinct(F.col("active.domain")).alias("matches"))

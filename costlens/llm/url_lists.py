"""Filtering of page captures by dated lists of domains, as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from costlens.llm.storage import stored


def list_intervals(entries: DataFrame) -> DataFrame:
    """(domain, intervals): when each domain was on which list, from dated entries.

    ``entries`` has list, domain, listed (boolean) and dated (timestamp); a
    domain is on a list from an entry that lists it until the next that takes
    it off, without end if none does. Of entries for the same moment the one
    that lists wins. Entries with a null are passed over, repeated ones change
    nothing, and domains are compared in lower case.
    """
    known = entries.dropna(subset=["list", "domain", "listed", "dated"]).groupBy(
        "list", F.lower(F.trim("domain")).alias("domain"), "dated").agg(F.max("listed").alias("listed"))
    following = Window.partitionBy("list", "domain").orderBy("dated")
    changes = known.withColumn("before", F.lag("listed").over(following)).where(
        "before IS NULL AND listed OR before <> listed")
    spans = changes.withColumn("until", F.lead("dated").over(following)).where("listed")
    return spans.groupBy("domain").agg(F.array_sort(F.collect_list(F.struct(
        F.col("dated").alias("since"), "until", "list"))).alias("intervals"))


def url_host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and a closing dot; null if there is none."""
    host = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
    return F.nullif(F.lower(F.regexp_replace(host, r"\.$", "")), F.lit(""))


def filtered_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at and any others) with ``host``, ``lists`` and ``blocked``.

    ``lists`` names every list that held the host or a domain above it when the
    page was fetched. A capture without a host or time is on no list. Every row
    comes back, repeated ones too; columns of the new names are replaced.
    """
    columns = captures.columns
    # The capture travels as one value, so none of its columns can clash with those of the join.
    captures = captures.select(F.struct("*").alias("capture"), url_host(F.col("url")).alias("host"), "fetched_at")
    labels = F.split("host", r"\.")
    # Each host is looked up once, however many captures it has: with all domains above it, in one row.
    hosts = captures.where("host IS NOT NULL").select("host").distinct().select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("domain"))
    listed = hosts.join(list_intervals(entries), "domain").groupBy("host").agg(
        F.flatten(F.collect_list("intervals")).alias("intervals"))
    active = F.filter("intervals", lambda i: (i["since"] <= F.col("fetched_at")) & (
        i["until"].isNull() | (F.col("fetched_at") < i["until"])))
    lists = F.coalesce(F.array_sort(F.array_distinct(F.transform(active, lambda i: i["list"]))), F.array().cast("array<string>"))
    # Stored, so that a host with very many captures can be split in the join.
    found = captures.join(stored(listed, "listed-hosts"), "host", "left").withColumn("lists", lists)
    passed = [F.col("capture").getField(c).alias(c) for c in columns if c not in ("host", "lists", "blocked")]
    return found.select(*passed, "host", "lists", (F.size("lists") > 0).alias("blocked"))

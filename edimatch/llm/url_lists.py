"""Judge page captures by the URL lists that were in force when they were fetched.

A list is a table of dated entries: on a day, a domain or a URL path was put on a
category's list or taken off it. Each entry holds until the next one for the same
pattern and category, so the entries become validity intervals. A capture is
listed if an interval of its host, a parent domain or a leading part of its path
covers the day of the fetch.

Entries of one day for one pattern count as listed if any of them lists it.
Patterns are compared in lower case without scheme, port and a final slash. URLs or
days that are missing are on no list. Every capture is returned, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _location(url: Column) -> Column:
    """Host and path in lower case, without scheme, user, port, query, fragment and final slash."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^([a-z][a-z0-9+.-]*:)?//([^/?#]*@)?|[?#].*$", "")
    return F.regexp_replace(F.regexp_replace(bare, r"^([^/]*?)\.?(:\d*)?(/|$)", "$1$3"), r"/+$", "")


def url_patterns(url: Column) -> Column:
    """All patterns that cover a URL: its host, the parent domains, and each leading part of its path."""
    place = _location(url)
    labels, steps = F.split(F.substring_index(place, "/", 1), r"\."), F.split(place, "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, F.lit(1), i), "/"))
    return F.array_distinct(F.concat(domains, paths))


def list_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, category, valid_from, valid_to) from (pattern, category, listed, entered_on).

    ``valid_to`` is the first day the entry no longer holds, NULL while it does.
    """
    daily = entries.select(_location(F.col("pattern")).alias("pattern"), "category", "entered_on", "listed") \
        .filter("pattern <> '' and category is not null and entered_on is not null") \
        .groupBy("pattern", "category", "entered_on").agg(F.max("listed").alias("listed"))
    following = Window.partitionBy("pattern", "category").orderBy("entered_on")
    return daily.withColumn("valid_to", F.lead("entered_on").over(following)).filter("listed") \
        .select("pattern", "category", F.col("entered_on").alias("valid_from"), "valid_to")


def judged_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (with url and fetched_on) plus is_listed, the categories and the patterns that list it.

    Columns of ``captures`` with one of these names are replaced.
    """
    captures = captures.drop("is_listed", "categories", "patterns")
    fetched = captures.select("url", "fetched_on").filter("url is not null and fetched_on is not null").distinct()
    # Each of these short rows becomes many patterns; without a fixed number they would end up in very few tasks.
    fetched = fetched.repartition(int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keyed = fetched.select("url", "fetched_on", F.explode(url_patterns(F.col("url"))).alias("pattern"))
    covering = (F.col("fetched_on") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_on") < F.col("valid_to")))
    found = keyed.join(list_intervals(entries), "pattern").filter(covering).groupBy("url", "fetched_on").agg(
        F.sort_array(F.collect_set("category")).alias("categories"), F.sort_array(F.collect_set("pattern")).alias("patterns"))
    none = F.array().cast("array<string>")
    return captures.join(found, ["url", "fetched_on"], "left").select(
        *captures.columns, F.col("categories").isNotNull().alias("is_listed"),
        F.coalesce("categories", none).alias("categories"), F.coalesce("patterns", none).alias("patterns"))

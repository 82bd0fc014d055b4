"""Not-modified revisits of web captures.

A crawler that gets "304 Not Modified" stores a revisit record without a body.
To use it, its page must be looked up: the latest earlier full response of the
same canonical URL. Validators tell whether it is still that version, and the
headers that a 304 may update are merged over the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlayers.llm.ranges import RANGE, in_ranges

# Header fields that a 304 response may carry to update a stored response.
UPDATED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
# Query parameters that only track where a visitor came from.
TRACKING = "utm_[a-z]+|ref|fbclid|gclid"


def canonical_url(url: Column | str) -> Column:
    """One text for all forms of an address: host in lower case without
    ``www.``, no scheme, user, default port, fragment or closing slash, and
    sorted query parameters without those for tracking. Null stays null."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    plain = F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*", 0), r"^.*@", ""))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&")
    query = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(rf"^(?i:{TRACKING})(=|$)")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&")))
                    .otherwise(""))


def lower_names(headers: Column) -> Column:
    """Headers with names in lower case; the last of equal names counts."""
    names = F.transform(F.map_keys(headers), F.lower)
    pairs = F.arrays_zip(names.alias("name"), F.map_values(headers).alias("value"))
    last = F.filter(pairs, lambda p, i: F.array_position(F.reverse(names), p["name"]) == F.size(names) - i)
    return F.map_from_entries(last)


def _merged(stored: Column, newer: Column) -> Column:
    """``stored`` headers with the permitted ones of ``newer`` put over them."""
    permitted = F.map_filter(newer, lambda name, value: name.isin(UPDATED) & value.isNotNull())
    kept = F.map_filter(stored, lambda name, value: ~F.array_contains(F.map_keys(permitted), name))
    return F.map_concat(kept, permitted)


def _verdict(revisit: Column, response: Column) -> Column:
    """How the validators of a revisit compare with those of a response. Entity
    tags go before dates, and weak tags match strong ones."""
    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")

    def compare(a: Column, b: Column) -> Column:
        return F.when(a == b, "matched").otherwise("changed")

    return (F.when(tag(revisit).isNotNull() & tag(response).isNotNull(), compare(tag(revisit), tag(response)))
            .when(revisit["last-modified"].isNotNull() & response["last-modified"].isNotNull(),
                  compare(revisit["last-modified"], response["last-modified"]))
            .otherwise("unverified"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each revisit in ``records``, with the response it stands for.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``kind``
    (``response`` or ``revisit``; others are left out), ``headers`` (a map) and
    ``payload_digest``; bodies are not needed and should not be in it.
    ``outcome`` is ``matched``, ``unverified`` (no validator in common),
    ``changed`` (validators differ) or ``missing`` (no earlier response, or no
    URL or time). The merged ``headers`` and the ``payload_digest`` are given
    for the first two; else the revisit's own headers and null. A response of
    the same instant counts as earlier; of equal times, the greatest id.
    """
    known = records.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", canonical_url("url").alias("page"), "captured_at", (F.col("kind") == "revisit").alias("revisit"),
        lower_names(F.coalesce("headers", F.expr("CAST(map() AS map<string,string>)"))).alias("headers"),
        "payload_digest")
    order = ["page", "captured_at", "revisit", "record_id"]
    ranged = in_ranges(known, order)
    response = F.when(~F.col("revisit") & F.col("captured_at").isNotNull(), F.struct(
        "record_id", "page", "captured_at", "headers", "payload_digest"))
    earlier = Window.partitionBy(RANGE, "page").orderBy(*order[1:])
    within = ranged.withColumn("found", F.last(response, ignorenulls=True).over(earlier))
    # A page's captures can go on in the next range: each range hands its last response on.
    ends = ranged.where(response.isNotNull()).groupBy(RANGE).agg(F.max_by(response, F.struct(*order)).alias("end"))
    ranges = ranged.select(RANGE).distinct().join(ends, RANGE, "left")
    before = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    handed = ranges.select(RANGE, F.last("end", ignorenulls=True).over(before).alias("handed"))
    joined = within.where("revisit").join(F.broadcast(handed), RANGE, "left")
    found = F.coalesce("found", F.when(F.col("handed.page") == F.col("page"), F.col("handed")))
    found = F.when(F.col("captured_at").isNotNull() & F.col("page").isNotNull(), found)
    joined = joined.withColumn("found", found)
    outcome = F.when(F.col("found").isNull(), "missing").otherwise(_verdict(F.col("headers"), F.col("found.headers")))
    joined = joined.withColumn("outcome", outcome)
    holds = F.col("outcome").isin("matched", "unverified")
    return joined.select(
        "record_id", "page", "captured_at", "outcome", F.col("found.record_id").alias("refers_to"),
        F.col("found.captured_at").alias("stored_at"),
        F.when(holds, _merged(F.col("found.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        F.when(holds, F.col("found.payload_digest")).alias("payload_digest"))

"""Resolve not-modified WARC revisits to their original responses, using only built-in Spark functions.

The as-of join runs on a narrow table without payloads. It is partitioned by URL and hour, and only one row per
hour is carried forward, so it tolerates any skew by URL. Payloads are joined last, in a join that Spark can split
when one response matches a very large number of revisits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.llm.frames import checkpoint_and_release_shuffle
from tallybarn.llm.urls import canonical_url
from tallybarn.llm.warc import http_header, warc_header
from tallybarn.operators.dedupe import keep_first
from tallybarn.operators.joins import join_dimension

# Hop-by-hop headers and headers that describe the stored body. A 304 must not update them (RFC 9111, 3.1 and 3.2).
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each not-modified revisit to the payload and updated headers of its URL's latest earlier full response.

    ``records`` is the output of :func:`tallybarn.llm.warc.parse_archives`. A revisit is a record with the
    server-not-modified profile or status 304; a full response has status 200 and is not truncated, segmented
    or damaged. Timestamp ties between responses go to the greatest record id. ``outcome`` is one of:

    * ``resolved``: the ETags match (weak comparison) or, if either is missing, the Last-Modified dates match;
    * ``unvalidated``: also resolved, but the two records have no validator in common;
    * ``validator_mismatch``: a validator differs, or the revisit refers to another record;
    * ``no_earlier_response``: no match was found, including when the URL or date is null.

    Only the first two outcomes have ``http_headers`` and a ``payload``, which is never truncated. There is no
    fallback to an older response. Duplicate revisits each produce a row, while duplicate responses are
    deduplicated. Extra columns are ignored, and empty input returns an empty DataFrame.
    """
    profile = F.coalesce(warc_header("warc-profile"), F.lit(""))
    not_modified = F.col("status").eqNullSafe(304) | profile.endswith(
        "/server-not-modified"
    )
    is_revisit = F.col("warc_type").isin("revisit", "response") & not_modified
    is_intact = F.coalesce(
        "damage", warc_header("warc-truncated"), warc_header("warc-segment-number")
    ).isNull()
    is_full_response = (
        (F.col("warc_type") == "response")
        & (F.col("status") == 200)
        & is_intact
        & ~not_modified
    )
    response_key = F.struct("captured_at", "record_id", "path", "record_no")

    captures = checkpoint_and_release_shuffle(
        records.filter(is_revisit | is_full_response).select(
            canonical_url("url").alias("canonical_url"),
            "captured_at",
            F.when(is_full_response, response_key).alias("response"),
            F.when(is_revisit, _revisit_struct()).alias("revisit"),
        )
    )
    revisits = captures.filter("revisit IS NOT NULL").select(
        "canonical_url", "captured_at", "revisit.*"
    )
    asof_joined = checkpoint_and_release_shuffle(
        join_dimension(
            revisits,
            _find_original_responses(captures),
            ["canonical_url", "captured_at"],
            spread="record_id",
        )
    )

    stored_response = F.struct(
        _cache_validators().alias("validators"), "http_headers", "payload"
    )
    originals = records.filter(is_full_response).select(
        response_key.alias("original"), stored_response.alias("stored")
    )
    matched = asof_joined.filter("original IS NOT NULL")
    unmatched = asof_joined.filter("original IS NULL")
    originals = keep_first(originals, ["original"], [F.xxhash64("stored")])
    with_payloads = join_dimension(
        matched,
        originals.join(matched.select("original").distinct(), "original", "left_semi"),
        ["original"],
    )
    outcome = _outcome()
    is_usable = outcome.isin("resolved", "unvalidated")
    return with_payloads.unionByName(unmatched, allowMissingColumns=True).select(
        "record_id",
        "url",
        "canonical_url",
        "captured_at",
        outcome.alias("outcome"),
        F.col("original.record_id").alias("original_id"),
        F.col("original.captured_at").alias("original_at"),
        F.when(is_usable, _merged_headers()).alias("http_headers"),
        F.when(is_usable, F.col("stored.payload")).alias("payload"),
    )


def _cache_validators() -> Column:
    etag = F.regexp_replace(
        F.coalesce(http_header("etag"), warc_header("warc-etag")), "^W/", ""
    )
    last_modified = F.coalesce(
        http_header("last-modified"), warc_header("warc-last-modified")
    )
    return F.struct(
        F.nullif(etag, F.lit("")).alias("etag"),
        F.nullif(last_modified, F.lit("")).alias("modified"),
    )


def _revisit_struct() -> Column:
    """Build a struct of a revisit's metadata and header updates, excluding protected and Connection-listed headers."""
    protected_names = F.concat(
        F.lit(list(PROTECTED_HEADERS)),
        F.split(F.lower(F.coalesce(http_header("connection"), F.lit(""))), r"\s*,\s*"),
    )
    updates = F.filter(
        F.coalesce("http_headers", F.array()),
        lambda header: ~F.array_contains(protected_names, header["name"]),
    )
    refers_to = warc_header("warc-refers-to").alias("refers_to")
    return F.struct(
        "record_id",
        "url",
        _cache_validators().alias("claimed"),
        refers_to,
        updates.alias("updates"),
    )


def _find_original_responses(captures: DataFrame) -> DataFrame:
    """For each URL and timestamp with a revisit, return the latest strictly earlier response as ``original``."""
    by_timestamp = (
        captures.dropna(subset=["canonical_url", "captured_at"])
        .groupBy("canonical_url", "captured_at")
        .agg(
            F.max("response").alias("response"),
            F.bool_or(F.col("response").isNull()).alias("revisited"),
        )
        .withColumn("hour", F.floor(F.unix_seconds("captured_at") / 3600))
    )

    def latest_prior_response(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("response").over(window)

    by_hour = by_timestamp.groupBy("canonical_url", "hour").agg(
        F.max("response").alias("response")
    )
    carried_forward = by_hour.select(
        "canonical_url",
        "hour",
        latest_prior_response("hour", "canonical_url").alias("carried"),
    )
    original = F.coalesce(
        latest_prior_response("captured_at", "canonical_url", "hour"), "carried"
    )
    return (
        by_timestamp.join(carried_forward, ["canonical_url", "hour"])
        .withColumn("original", original)
        .filter("revisited")
        .select("canonical_url", "captured_at", "original")
    )


def _outcome() -> Column:
    validators_match = F.coalesce(
        *(
            F.col("claimed")[name] == F.col("stored.validators")[name]
            for name in ("etag", "modified")
        )
    )
    return (
        F.when(F.col("original").isNull(), "no_earlier_response")
        .when(
            ~validators_match | (F.col("refers_to") != F.col("original.record_id")),
            "validator_mismatch",
        )
        .when(validators_match, "resolved")
        .otherwise("unvalidated")
    )


def _merged_headers() -> Column:
    """Return the stored headers that the revisit does not override, followed by the revisit's header updates."""
    stored_headers = F.coalesce("stored.http_headers", F.array())
    return F.concat(
        F.filter(
            stored_headers,
            lambda header: ~F.array_contains("updates.name", header["name"]),
        ),
        "updates",
    )

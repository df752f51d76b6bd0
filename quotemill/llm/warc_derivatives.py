"""Derive metadata (WAT) and plain-text conversion (WET) records from WARC responses.

Both reference the source response by record id, and the metadata also references the conversion.
The metadata stores all original response headers alongside recomputed digests, so source
corruption can be detected from the derived records alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode_outer,
    lit,
    lower,
    regexp_extract,
    struct,
    to_json,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from quotemill.llm import warc
from quotemill.llm.batches import batch_function
from quotemill.llm.web_pages import PAGE_TYPE, read_responses

COPIED_FIELDS = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address")


def _verify_digest(part: str) -> Column:
    """Compare stated and computed digests. ``matches`` is null unless stated as base32 SHA-1."""
    stated = col(f"stated_{part}_digest")
    actual = col(f"{part}_digest")
    matches = when(stated.rlike("(?i)^sha1:.{32}$"), upper(stated) == upper(actual))
    return struct(
        stated.alias("stated"), actual.alias("actual"), matches.alias("matches")
    )


def _envelope(conversion_id: Column) -> Column:
    status = regexp_extract("page.head", r"^\S+ +(\d{3})", 1).try_cast("int")
    fields = {
        "warc_headers": warc.parse_header_fields(),
        "block_digest": _verify_digest("block"),
        "payload_digest": _verify_digest("payload"),
        "payload_length": col("page.payload_length"),
        "http_status": status,
        "http_headers": warc.parse_header_fields("page.head"),
        "title": col("page.title"),
        "links": col("page.links"),
        "conversion_id": when(col("page.text").isNotNull(), conversion_id),
        "conversion_skipped": col("page.skipped"),
    }
    return to_json(struct(*(column.alias(name) for name, column in fields.items())))


def derive_records(
    records: DataFrame, copied_fields: Sequence[str] = COPIED_FIELDS
) -> DataFrame:
    """Build a metadata record for every response and a conversion record for each text response.

    Takes ``head`` and ``block`` columns and returns those plus ``record_type``. Headers in
    ``copied_fields`` are copied from the response when present. Record ids are derived from the
    response id, so duplicate rows produce identical records. A response with no id is referenced
    by a content-based id.

    Non-response records and rows with a null ``head`` are dropped. A null ``block`` is treated as
    empty, and an empty page produces an empty conversion. Other columns are ignored, and empty
    input produces empty output. Does not shuffle.

    Pages are converted in full, compressed or not, up to Spark's 2 GiB limit per value. A task
    needs several times a page's decompressed size in memory. If a decompressed body exceeds the
    limit, or its content encoding is corrupt or neither gzip nor deflate, the reason is recorded
    in the metadata's ``conversion_skipped`` field.
    """
    parse_udf = batch_function(
        read_responses, from_arrow_type(PAGE_TYPE).simpleString()
    )
    responses = records.where(lower(warc.field("WARC-Type")) == "response").select(
        "head", coalesce("block", lit(b"")).alias("block")
    )
    fallback_id = warc.record_id(concat("head", "page.block_sha1"))
    pages = responses.withColumn("page", parse_udf("block")).select(
        "head",
        "page",
        coalesce(warc.field("WARC-Record-ID"), fallback_id).alias("source_id"),
        warc.field("WARC-Block-Digest").alias("stated_block_digest"),
        warc.field("WARC-Payload-Digest").alias("stated_payload_digest"),
        warc.format_digest("page.block_sha1").alias("block_digest"),
        warc.format_digest("page.payload_sha1").alias("payload_digest"),
    )

    def make_id(record_type: Column) -> Column:
        return warc.record_id(concat(record_type, "source_id"))

    contents = create_map(
        lit("metadata"),
        _envelope(make_id(lit("conversion"))),
        lit("conversion"),
        "page.text",
    )
    derived = (
        pages.withColumns(
            {"copied": array(*map(warc.field, copied_fields)), "contents": contents}
        )
        .select("*", explode_outer("contents").alias("kind", "block"))
        .where(col("block").isNotNull())
        .withColumn("block", col("block").cast("binary"))
    )
    json_type = when(col("kind") == "metadata", "application/json")
    headers = {
        "WARC-Type": col("kind"),
        "WARC-Record-ID": make_id(col("kind")),
        "WARC-Refers-To": col("source_id"),
        **{name: col("copied")[index] for index, name in enumerate(copied_fields)},
        "Source-Payload-Digest": col("payload_digest"),
        "Content-Type": json_type.otherwise("text/plain; charset=utf-8"),
    }
    return derived.select(
        col("kind").alias("record_type"), warc.make_head(headers).alias("head"), "block"
    )


def write_derivatives(
    records: DataFrame, path: str, copied_fields: Sequence[str] = COPIED_FIELDS
) -> None:
    """Write ``derive_records`` output as ``.warc.wat.gz`` and ``.warc.wet.gz`` in one pass."""
    suffix = when(col("record_type") == "metadata", "warc.wat").otherwise("warc.wet")
    warc.write_warc(derive_records(records, copied_fields), path, suffix)

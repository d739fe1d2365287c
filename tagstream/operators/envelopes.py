"""Encode statuses as envelope messages and decode topic payloads back.

Decoding keeps the order of checks of the leaderboard job that reads the topic:
payloads that are null or at most 50 bytes are skipped before any parsing;
longer ones are valid envelopes or get a reason:

* ``not_utf8``      the bytes are not well-formed UTF-8;
* ``not_json``      the text is not one JSON object (truncated objects, log
                    lines before the object, trailing text, single quotes
                    and raw control characters in strings included);
* ``missing_field`` user, location, id, created_at or text is absent, or
                    text is not a JSON string (JSON null included).

Valid rows carry the nine envelope leaves as the exact unescaped strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions import envelope as env
from tagstream.functions import payloads as pl
from tagstream.operators.evaluate import with_column_once
from tagstream.schemas import ENVELOPE_LEAVES, MIN_PAYLOAD_BYTES

_TOP_FIELDS = ["user", "location", "id", "created_at", "text"]


def to_envelope(statuses: DataFrame) -> DataFrame:
    """One envelope per status: columns user, location, id, created_at, text (all strings)."""
    return statuses.select(env.envelope_struct().alias("e")).select("e.*")


def encode_messages(statuses: DataFrame, topic: str) -> DataFrame:
    """One keyless message per status: key (null), value (envelope JSON bytes), topic."""
    return statuses.select(
        F.lit(None).cast("binary").alias("key"),
        env.json_encode(env.envelope_struct()).alias("value"),
        F.lit(topic).alias("topic"),
    )


def encode_envelopes(statuses: DataFrame) -> DataFrame:
    """The status id beside the message value the ingest job would publish for it."""
    return statuses.select("id", env.json_encode(env.envelope_struct()).alias("value"))


def with_envelope(records: DataFrame, payload: Column) -> DataFrame:
    """Add ``_envelope``: the payload's five envelope fields as variants, null unless it is one JSON object."""
    pl.accept_repeated_keys(records.sparkSession)
    text = pl.payload_string(payload)
    parsed = with_column_once(records, "_parsed", pl.parse_fields(text, _TOP_FIELDS))
    return parsed.withColumn("_envelope", pl.single_object(text, F.col("_parsed"))).drop("_parsed")


def envelope_reason(value: Column | str, parsed: Column) -> Column:
    """Why a payload is not a valid envelope, or null when it is one.

    ``parsed`` is the ``_envelope`` of the same payload (see :func:`with_envelope`).
    """
    text = pl.payload_string(value)
    missing = (
        parsed.getField("user").isNull()
        | parsed.getField("location").isNull()
        | parsed.getField("id").isNull()
        | parsed.getField("created_at").isNull()
        | ~pl.is_json_string(parsed.getField("text"))
    )
    return (
        F.when(~pl.is_utf8(text), F.lit("not_utf8"))
        .when(parsed.isNull(), F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
    )


def envelope_leaves(parsed: Column) -> list[Column]:
    """The nine envelope leaves of a parsed payload, named as in ENVELOPE_LEAVES."""
    user = parsed.getField("user")
    location = parsed.getField("location")
    exprs = [
        pl.leaf(parsed.getField("id"), "$"),
        pl.leaf(parsed.getField("created_at"), "$"),
        pl.leaf(parsed.getField("text"), "$"),
        pl.leaf(user, "$.id"),
        pl.leaf(user, "$.name"),
        pl.leaf(user, "$.screen_name"),
        pl.leaf(user, "$.profile_image_url"),
        pl.leaf(location, "$.lat"),
        pl.leaf(location, "$.lon"),
    ]
    return [e.alias(n) for e, n in zip(exprs, ENVELOPE_LEAVES)]


def decode_payloads(
    records: DataFrame, longer_than: int = MIN_PAYLOAD_BYTES, keep_parsed: bool = False
) -> DataFrame:
    """Records past the length guard, each with ``reason`` and the envelope leaves.

    Keeps the record columns (and, with ``keep_parsed``, the parsed fields as
    ``envelope``).  ``reason`` is null for valid envelopes; the leaves are
    meaningful only for those.  The length test runs before any parsing, and
    the parse and the checks run once per record even when a later filter
    keeps only valid (or only invalid) rows.
    """
    columns = records.columns
    guarded = records.where(pl.is_longer_than("value", longer_than))
    parsed = with_envelope(guarded, F.col("value"))
    reason = envelope_reason(F.col("value"), F.col("_envelope"))
    extra = [F.col("_envelope").alias("envelope")] if keep_parsed else []
    return parsed.select(*columns, reason.alias("reason"), *envelope_leaves(F.col("_envelope")), *extra)


def reencode_envelope(parsed: Column) -> Column:
    """JSON bytes of a parsed envelope with only the envelope fields kept.

    Leaves are copied as they were (a JSON null stays null, an absent leaf
    stays absent, every value keeps its JSON type); fields outside the
    envelope, such as user.time_zone, are dropped.  A user or location that
    is not an object is copied whole.
    """

    def trimmed(field: str, leaves: tuple[str, ...]) -> Column:
        v = parsed.getField(field)
        kept = F.struct(*[F.variant_get(v, f"$.{n}", "variant").alias(n) for n in leaves])
        return F.when(pl.is_json_object(v), F.to_json(kept)).otherwise(F.to_json(v))

    rest = F.to_json(F.struct(*[parsed.getField(n).alias(n) for n in ("id", "created_at", "text")]))
    return F.concat(
        F.lit('{"user":'),
        trimmed("user", ("id", "name", "screen_name", "profile_image_url")),
        F.lit(',"location":'),
        trimmed("location", ("lat", "lon")),
        F.lit(","),
        F.substring(rest, F.lit(2), F.length(rest)),
    ).cast("binary")


def valid_envelopes(decoded: DataFrame) -> DataFrame:
    """Decoded rows that hold a valid envelope."""
    return decoded.where(F.col("reason").isNull())


def quarantined(decoded: DataFrame) -> DataFrame:
    """Decoded rows that passed the length guard but are not valid envelopes."""
    return decoded.where(F.col("reason").isNotNull())


def strict_envelopes(decoded: DataFrame) -> DataFrame:
    """Valid envelopes, failing the job on the first invalid payload it meets.

    The error names the record by topic, partition and offset and gives the
    reason.  The check sits in a filter, so column pruning cannot remove it.
    """
    message = F.format_string(
        "invalid envelope in topic %s partition %s offset %s: %s",
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("reason"),
    )
    return decoded.where(
        F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    )


def decode_envelopes(records: DataFrame, strict: bool = True, longer_than: int = MIN_PAYLOAD_BYTES) -> DataFrame:
    """Decode a topic's payloads into envelope rows (partition, offset and the nine leaves).

    Payloads of ``longer_than`` bytes or fewer are skipped.  ``strict`` fails
    the job on the first longer payload that is not an envelope; otherwise
    such payloads are left out (see :func:`quarantined` to list them).
    """
    decoded = decode_payloads(records, longer_than)
    kept = strict_envelopes(decoded) if strict else valid_envelopes(decoded)
    return kept.select("partition", "offset", *ENVELOPE_LEAVES)

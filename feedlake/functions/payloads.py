"""Message payload codecs as Column expressions.

* strict UTF-8 decoding that flags bad bodies instead of raising,
* strict base64 for push events,
* payload kind detection (empty, avro, invalid_utf8, json, text),
* post times as JSON strings and back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.avro_codec import is_avro_container

# Characters kept before base64 decoding; everything else is ignored.
_BASE64_NOISE = r"[^A-Za-z0-9+/=]"
# After cleaning: alphabet characters, then at most two '=' at the very end.
_BASE64_SHAPE = r"\A[A-Za-z0-9+/]*={0,2}\z"
# Post time text: date, time, optional fraction; digits beyond microseconds are cut off.
_TIME_TEXT = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"
_MICROS = 26


def utf8_text(data: Column) -> Column:
    """The body as text when it is valid UTF-8 as a whole, else null."""
    return F.try_validate_utf8(data.cast("string"))


def base64_clean(text: Column) -> Column:
    """``text`` without characters outside ``A-Z a-z 0-9 + / =``.

    The common case - clean base64, possibly broken into MIME lines - is
    handled by dropping line breaks with ``translate``; only text with other
    stray characters goes through the regular expression.
    """
    fast = F.translate(text, "\r\n", "")
    return F.when(fast.rlike(_BASE64_SHAPE), fast).otherwise(
        F.regexp_replace(text, _BASE64_NOISE, ""))


def base64_decode(text: Column) -> Column:
    """``struct<payload: binary, ok: boolean>``, decoded once per row.

    After dropping foreign characters the text must be standard base64: a
    length that is a multiple of 4 and ``=`` only as final padding.  Null
    text is not decodable; empty text decodes to empty bytes.
    """
    fast = F.translate(text, "\r\n", "")
    fast_ok = fast.rlike(_BASE64_SHAPE)
    cleaned = F.when(fast_ok, fast).otherwise(F.regexp_replace(text, _BASE64_NOISE, ""))
    shaped = F.when(fast_ok, F.lit(True)).otherwise(cleaned.rlike(_BASE64_SHAPE))
    ok = F.coalesce((F.length(cleaned) % 4 == 0) & shaped, F.lit(False))
    return F.struct(F.when(ok, F.try_to_binary(cleaned, F.lit("base64"))).alias("payload"),
                    ok.alias("ok"))


def base64_ok(text: Column) -> Column:
    """True when ``text`` decodes under the rules of ``base64_decode``."""
    return base64_decode(text)["ok"]


def base64_payload(text: Column) -> Column:
    """Decoded bytes, or null when the text is not decodable."""
    return base64_decode(text)["payload"]


def json_value(text: Column) -> Column:
    """The text parsed as a VARIANT when it is exactly one JSON object, else null.

    ``try_parse_json`` reads the first value and ignores what follows.  So the
    text is parsed as the first element of a list, with a mark behind it: only
    if the text is one whole value is the mark the second element.  Of a repeated
    key the last value counts if ``spark.sql.variant.allowDuplicateKeys`` is set.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"#end"]')))
    whole = ((F.try_variant_get(listed, "$[1]", "string") == "#end")
             & F.try_variant_get(listed, "$[2]", "variant").isNull())
    parsed = F.try_variant_get(listed, "$[0]", "variant")
    return F.when(whole & F.schema_of_variant(parsed).startswith("OBJECT"), parsed)


def payload_kind(data: Column) -> Column:
    """empty, avro, invalid_utf8, json or text, decided in that order."""
    text = utf8_text(data)
    return (F.when(F.length(data) == 0, "empty")
             .when(is_avro_container(data), "avro")
             .when(text.isNull(), "invalid_utf8")
             .when(json_value(text).isNotNull(), "json")
             .otherwise("text"))


def time_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, plus ``.ffffff`` only for a non-zero fraction."""
    return (F.when(F.pmod(F.unix_micros(ts), F.lit(1_000_000)) == 0,
                   F.date_format(ts, "yyyy-MM-dd HH:mm:ss"))
             .otherwise(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")))


def parse_time_text(text: Column) -> Column:
    """Inverse of ``time_text``: null unless the text has exactly that shape."""
    return F.when(text.rlike(_TIME_TEXT),
                  F.try_to_timestamp(F.left(text, F.lit(_MICROS)), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded down."""
    micros = F.unix_micros(ts)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")

"""Posts as payloads: parsing JSON or Avro bodies into typed rows, and back.

``parse_posts`` adds, to any DataFrame with a binary payload column, the
payload ``format`` (json or avro), the 21 typed post fields and a ``reason``
that is null for posts and names why other payloads are not posts.  JSON is
parsed once into a VARIANT on the JVM; the types of the object's own values are
checked so that a number in a string field (or the
reverse) is a reject and not a silent cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.avro_codec import avro_first_record, is_avro_container
from feedlake.functions.payloads import epoch_seconds, json_value, parse_time_text, \
    time_text, utf8_text
from feedlake.schemas import POST_COLUMNS, POST_FIELDS, TIME_FIELDS, WIRE_COLUMNS

_INT_NAMES = [n for n, t in POST_FIELDS if t == "int"]
_TEXT_NAMES = [n for n, t in POST_FIELDS if t != "int"]
_INT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "VOID"]
_TEXT_TYPES = ["STRING", "VOID"]
# All post fields as JSON types: integers as BIGINT, times still as text.
_JSON_ROW = "struct<" + ", ".join(
    f"{n}: {'bigint' if t == 'int' else 'string'}" for n, t in POST_FIELDS) + ">"


def _field_types(parsed: Column) -> Column:
    """The object's own keys and the type of each value; keys inside values do not count."""
    return F.transform_values(F.try_variant_get(parsed, "$", "map<string,variant>"),
                              lambda _, value: F.schema_of_variant(value))


def _wrong_fields(types: Column) -> Column:
    """Post fields whose value is neither null nor of the field's type."""
    def wrong(names: list[str], allowed: list[str]) -> Column:
        return F.filter(F.lit(names), lambda n: ~F.coalesce(
            F.try_element_at(types, n).isin(allowed), F.lit(True)))
    return F.concat(wrong(_INT_NAMES, _INT_TYPES), wrong(_TEXT_NAMES, _TEXT_TYPES))


def parse_posts(df: DataFrame, data: str = "data") -> DataFrame:
    """Adds ``format``, the 21 post fields and ``reason`` (null for posts).

    ``format`` is json or avro for every readable object or container, and
    each field holds its value when it has the right type, else null; so a
    job that needs one field can use messages whose other fields are
    broken, while ``reason`` is null only when every field is well typed.

    JSON objects are parsed once into a VARIANT, read into one typed row, and
    type-checked value by value (``schema_of_variant``):
    a field whose JSON type is wrong is null and named in ``reason``.  Avro
    containers are decoded by ``avro_first_record``.
    """
    body = F.col(data)
    text = utf8_text(body)
    kind = (F.when(body.isNull(), "null").when(F.length(body) == 0, "empty")
             .when(is_avro_container(body), "avro").when(text.isNull(), "invalid")
             .otherwise("text"))
    # The payload kind and the parsed JSON are computed first; the Avro
    # decoder's input reads the kind, so Spark must evaluate that projection
    # below the decoder.  Filters on the result are pushed down only as far
    # as the decoder and read the parsed JSON as a column: each payload is
    # parsed once even though filters do not share subexpressions.
    parsed = json_value(text)
    staged = (df.select("*", kind.alias("_kind"), parsed.alias("_json"))
                .select("*", _field_types(F.col("_json")).alias("_jtypes"),
                        F.try_variant_get("_json", "$", _JSON_ROW).alias("_jrow"))
                .withColumn("_jbad", _wrong_fields(F.col("_jtypes")))
                .select("*", avro_first_record(body, F.col("_kind") == "avro").alias("_avro")))

    jrow = F.col("_jrow")
    jbad = F.col("_jbad")
    json_cols = {}
    for name, typ in POST_FIELDS:
        typed = ~F.array_contains(jbad, name)
        if typ == "timestamp":
            json_cols[name] = F.when(typed, parse_time_text(jrow[name]))
        elif typ == "int":
            json_cols[name] = F.when(typed & jrow[name].between(-2**31, 2**31 - 1), jrow[name])
        else:
            json_cols[name] = F.when(typed, jrow[name])
    types = F.col("_jtypes")
    bad = F.try_element_at(jbad, F.lit(1))
    checks = [F.when(~F.arrays_overlap(F.map_keys(types), F.lit(POST_COLUMNS)), F.lit("no post fields")),
              F.when(bad.isNotNull(), F.concat(F.lit("wrong type: "), bad))]
    for name in _INT_NAMES:
        checks.append(F.when(jrow[name].isNotNull() & ~jrow[name].between(-2**31, 2**31 - 1),
                             F.lit(f"wrong type: {name}")))
    for name in TIME_FIELDS:
        checks.append(F.when(jrow[name].isNotNull() & parse_time_text(jrow[name]).isNull(),
                             F.lit(f"unreadable time: {name}")))
    json_reason = F.coalesce(*checks)

    avro = F.col("_avro")
    avro_cols = {}
    for name, _ in POST_FIELDS:
        if name == "poster":
            avro_cols[name] = F.lit(None).cast("string")
        elif name in TIME_FIELDS:
            avro_cols[name] = F.timestamp_seconds(avro[name])
        else:
            avro_cols[name] = avro[name]
    avro_reason = (F.when(avro["error"].isNotNull(),
                          F.concat(F.lit("unreadable avro: "), avro["error"]))
                    .when(avro["n_records"] < 1, F.lit("empty avro container"))
                    .when(avro["bad_field"].isNotNull(),
                          F.concat(F.lit("wrong type: "), avro["bad_field"])))

    k = F.col("_kind")
    is_json = F.col("_json").isNotNull()
    readable = avro["error"].isNull() & (avro["n_records"] >= 1)
    fmt = F.when(k == "avro", F.when(readable, "avro")).when(is_json, "json")
    reason = (F.when(k == "null", "null payload").when(k == "empty", "empty payload")
               .when(k == "avro", avro_reason).when(k == "invalid", "invalid utf-8")
               .when(~is_json, "not a json object").otherwise(json_reason))
    fields = [F.when(k == "avro", avro_cols[n]).when(is_json, json_cols[n]).cast(t).alias(n)
              for n, t in POST_FIELDS]
    return staged.select(*df.columns, fmt.alias("format"), *fields, reason.alias("reason"))


def post_json(df: DataFrame) -> Column:
    """UTF-8 JSON object of the 21 post fields; nulls kept, times as text."""
    values = [time_text(F.col(n)).alias(n) if n in TIME_FIELDS else F.col(n)
              for n in POST_COLUMNS]
    return F.encode(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), "UTF-8")


def wire_columns() -> list[Column]:
    """The 20 wire fields: no ``poster``, times as epoch seconds."""
    return [epoch_seconds(F.col(n)).alias(n) if n in TIME_FIELDS else F.col(n)
            for n in WIRE_COLUMNS]

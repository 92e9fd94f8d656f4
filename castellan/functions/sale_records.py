"""Validation of raw sale records against the four-field ``Sale`` schema.

Records are JSON texts parsed into Spark's VARIANT type, so every check below is a
JVM expression: the type of each field is read with ``schema_of_variant`` and the
first failing field gives the reason. Integers parse as BIGINT; a number written
with a fraction (even ``12.0``) parses as a DECIMAL or DOUBLE, and an integer too
large for 64 bits as a DECIMAL with scale 0 and 19 or more digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The Sale record: field names in order, all required.
STRING_FIELDS = ["client", "purchase_date", "product"]
PRICE_FIELD = "price"
SALE_FIELDS = STRING_FIELDS + [PRICE_FIELD]
INT_MIN, INT_MAX = -2147483648, 2147483647

SALE_AVRO_SCHEMA = (
    '{"type":"record","name":"Sale","fields":['
    '{"name":"client","type":"string"},'
    '{"name":"purchase_date","type":"string"},'
    '{"name":"product","type":"string"},'
    '{"name":"price","type":"int"}]}'
)


def accept_repeated_fields(spark: SparkSession) -> None:
    """Let JSON objects that name a field twice parse in this session; the last value counts.

    Spark refuses them otherwise, and one such record would void its whole page.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parsed(record: Column) -> Column:
    """VARIANT of a JSON text; NULL when the text is not valid JSON."""
    return F.try_parse_json(record)


def field_reason(v: Column, name: str) -> Column:
    """NULL when field ``name`` of object ``v`` is valid, else its failure reason."""
    value = F.try_variant_get(v, f"$.{name}", "variant")
    kind = F.schema_of_variant(value)
    missing = value.isNull()
    if name == PRICE_FIELD:
        as_long = F.try_variant_get(value, "$", "bigint")
        big_integer = kind.rlike(r"^DECIMAL\((19|[2-9][0-9]|[1-9][0-9]{2,}),0\)$")
        return (F.when(missing, F.lit("missing"))
                .when(kind == "VOID", F.lit("null"))
                .when(kind == "BIGINT",
                      F.when((as_long < INT_MIN) | (as_long > INT_MAX), F.lit("range")))
                .when(big_integer, F.lit("range"))
                .otherwise(F.lit("type")))
    return (F.when(missing, F.lit("missing"))
            .when(kind == "VOID", F.lit("null"))
            .when(kind != "STRING", F.lit("type")))


def failure_reason(record: Column) -> Column:
    """First failing field's reason for a raw record text, or NULL when valid."""
    return failure_reason_of(parsed(record))


def failure_reason_of(v: Column) -> Column:
    """First failing field's reason for a parsed record (VARIANT), or NULL when valid.

    Fields are checked in the order client, purchase_date, product, price; a record
    that is not a JSON object (or not JSON) fails with 'type'. Extra fields are ignored.
    Pass a column that holds the parsed record so the text is parsed once per row.
    """
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    reason = None
    for name in SALE_FIELDS:
        r = field_reason(v, name)
        reason = r if reason is None else F.coalesce(reason, r)
    return F.when(v.isNull() | ~F.coalesce(is_object, F.lit(False)), F.lit("type")).otherwise(reason)


def typed_sale_columns(record: Column) -> list[Column]:
    """The four Sale values of a valid record text, exactly as in the JSON."""
    return typed_sale_columns_of(parsed(record))


def typed_sale_columns_of(v: Column) -> list[Column]:
    """The four Sale values of a valid parsed record (VARIANT)."""
    cols = [F.try_variant_get(v, f"$.{name}", "string").alias(name) for name in STRING_FIELDS]
    cols.append(F.try_variant_get(v, f"$.{PRICE_FIELD}", "int").alias(PRICE_FIELD))
    return cols


def record_texts(pages: DataFrame, *keep: str) -> DataFrame:
    """``keep``, ``pos``, ``record`` and ``_v`` of every element of JSON arrays.

    ``pages`` has the arrays' text in ``body`` and the same as ``_items`` (array<variant>).

    Objects keep the text they came with (a price of 12.0 stays one); other elements, which
    that reading would unquote, are written from the VARIANT.
    """
    # An inner explode would look for empty arrays first, and parse every body twice for it.
    exploded = pages.withColumn("_texts", F.from_json("body", "array<string>")).select(
        *keep, "_texts", F.posexplode_outer("_items").alias("_p", "_v")).where("_p is not null")
    record = F.when(F.schema_of_variant("_v").startswith("OBJECT"), F.get("_texts", F.col("_p")))
    return exploded.select(*keep, (F.col("_p") + 1).cast("int").alias("pos"),
                           F.coalesce(record, F.to_json("_v")).alias("record"), "_v")

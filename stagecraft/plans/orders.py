"""Validating, typing and merging landed order lines.

``clean_orders`` splits raw text rows into typed rows and a quarantine;
``current_lines`` keeps the winning version of each order line. The winner
rule is a maximum over a struct (greatest landed time, then the raw row left
to right, NULL lowest), so merging is associative, commutative and
idempotent: batches may be applied in any order, or twice, with one result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import DIGITS_PATTERN, NUMBER_PATTERN, strip_white
from ..functions.text import nfc
from ..functions.timestamps import parse_order_time, parse_space_time

RAW_COLUMNS = [
    "order_ref",
    "line_no",
    "city",
    "tags",
    "qty",
    "price",
    "discount",
    "status",
    "ordered_at",
    "landed_at",
    "email",
    "url",
    "note",
    "source_file",
]

KEY = ["order_ref", "line_no"]

TRUSTED_SCHEMA = T.StructType(
    [
        T.StructField("order_ref", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("qty", T.IntegerType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("discount", T.DecimalType(4, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("ordered_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("email", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

TRUSTED_COLUMNS = [f.name for f in TRUSTED_SCHEMA.fields]

# Printable ASCII with no outer spaces: such text is already trimmed and
# NFC, so only other values go through the normaliser.
_PLAIN_ASCII = r"^([\x21-\x7E]([\x20-\x7E]*[\x21-\x7E])?)?$(?!\n)"

_INT_TEXT = r"^\s*[+-]?\d+\s*$"
_PRICE_TEXT = r"^\s*\d+(\.\d{1,2})?\s*$"


def trim_nfc(c: Column) -> Column:
    """Outer white space removed and NFC-composed; only values that are not
    plain trimmed ASCII are normalised."""
    plain = c.rlike(_PLAIN_ASCII)
    return F.when(plain, c).otherwise(nfc(F.when(~plain, strip_white(c))))


def _trim_lower(c: Column) -> Column:
    return F.lower(strip_white(c))


def failure_reason() -> Column:
    """The first failing check, named by its column, or NULL when valid."""
    qty = strip_white(F.col("qty"))
    price = strip_white(F.col("price"))
    return (
        F.when(~F.coalesce(F.col("line_no").rlike(DIGITS_PATTERN), F.lit(False)) | F.col("line_no").try_cast("int").isNull(), F.lit("line_no"))
        .when(~F.coalesce(F.col("qty").rlike(_INT_TEXT), F.lit(False)) | qty.try_cast("int").isNull(), F.lit("qty"))
        .when(
            ~F.coalesce(F.col("price").rlike(_PRICE_TEXT), F.lit(False)) | price.try_cast(T.DecimalType(12, 2)).isNull(),
            F.lit("price"),
        )
        .when(parse_order_time(F.col("ordered_at")).isNull(), F.lit("ordered_at"))
    )


def typed_columns() -> list[Column]:
    """The trusted columns computed from raw text (for rows that passed)."""
    discount = F.when(
        F.col("discount").rlike(NUMBER_PATTERN),
        strip_white(F.col("discount")).try_cast(T.DecimalType(4, 2)),
    )
    tags = F.coalesce(
        F.filter(F.split(F.col("tags"), "-", -1), lambda t: t != F.lit("")),
        F.array().cast(T.ArrayType(T.StringType())),
    )
    return [
        F.col("order_ref"),
        F.col("line_no").try_cast("int").alias("line_no"),
        trim_nfc(F.col("city")).alias("city"),
        tags.alias("tags"),
        strip_white(F.col("qty")).try_cast("int").alias("qty"),
        strip_white(F.col("price")).try_cast(T.DecimalType(12, 2)).alias("price"),
        discount.alias("discount"),
        _trim_lower(F.col("status")).alias("status"),
        parse_order_time(F.col("ordered_at")).alias("ordered_at"),
        parse_space_time(F.col("landed_at")).alias("landed_at"),
        _trim_lower(F.col("email")).alias("email"),
        F.col("url"),
        F.col("note"),
        F.col("source_file"),
    ]


def version_key() -> Column:
    """Ordering of competing versions of one order line: landed time first,
    then the raw row's columns left to right as text (NULL lowest)."""
    return F.struct(
        parse_space_time(F.col("landed_at")).alias("landed"),
        *[F.col(c).alias(f"raw_{c}") for c in RAW_COLUMNS],
    )


def checked_orders(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with a ``reason`` column (NULL when valid)."""
    return raw.select(*RAW_COLUMNS).distinct().withColumn("reason", failure_reason())


def clean_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw order rows into ``(valid, quarantine)``.

    Exact repeated rows count once. ``valid`` has the trusted schema plus
    the hidden ``_version`` ordering column used by merges; ``quarantine`` is
    the raw row with its ``reason``.
    """
    return split_checked(checked_orders(raw))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)`` from rows already carrying ``reason``."""
    valid = checked.where(F.col("reason").isNull()).select(*typed_columns(), version_key().alias("_version"))
    quarantine = checked.where(F.col("reason").isNotNull())
    return valid, quarantine


def valid_versions(raw: DataFrame) -> DataFrame:
    """The typed valid rows with ``_version``, exact repeats kept.

    For merges: :func:`current_lines` keeps a per-key maximum, which ignores
    repeats, so the whole-row ``distinct`` of :func:`clean_orders` (a
    shuffle of every raw column) would be wasted there.
    """
    return split_checked(raw.select(*RAW_COLUMNS).withColumn("reason", failure_reason()))[0]


def valid_orders(raw: DataFrame) -> DataFrame:
    """The typed valid rows, in the trusted schema."""
    return clean_orders(raw)[0].select(*TRUSTED_COLUMNS)


def current_lines(versions: DataFrame) -> DataFrame:
    """One row per (order_ref, line_no): the version with the greatest
    ``_version``. A combinable ``max`` aggregate, so each task reduces its
    own versions of a key before the shuffle."""
    packed = F.struct(F.col("_version").alias("v"), *[F.col(c) for c in TRUSTED_COLUMNS if c not in KEY])
    best = versions.groupBy(*KEY).agg(F.max(packed).alias("best"))
    return best.select(
        *[F.col(c) if c in KEY else F.col("best").getField(c).alias(c) for c in TRUSTED_COLUMNS],
        F.col("best").getField("v").alias("_version"),
    )


def revenue(qty: Column, price: Column, discount: Column) -> Column:
    """qty × price × (1 − discount) in exact decimal arithmetic; a missing
    discount counts as 0."""
    return qty.cast(T.DecimalType(10, 0)) * price * (F.lit(1) - F.coalesce(discount, F.lit(0).cast(T.DecimalType(4, 2))))


def to_double(c: Column) -> Column:
    return c.cast(T.DoubleType())


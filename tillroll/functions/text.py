"""Cleaning of text typed by hand into order and sales feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings that mean "no value" in the raw feeds, compared after trimming and lower-casing.
MISSING_TOKENS = ("", "null")

TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def missing_to_null(c: Column) -> Column:
    """NULL when the text is NULL, blank, or a missing-value token in any case."""
    t = F.lower(F.trim(c))
    return F.when(c.isNull() | t.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_id_list(c: Column) -> Column:
    """Comma-separated integer ids as ``array<int>``.

    Pieces are trimmed and keep their written order and repeats. A missing text
    gives NULL, and so does any piece that is not an integer, so an empty list
    never appears.
    """
    text = missing_to_null(c)
    ids = F.transform(F.split(text, ","), lambda x: F.trim(x).try_cast("int"))
    return F.when(text.isNull() | F.exists(ids, lambda x: x.isNull()), F.lit(None).cast("array<int>")).otherwise(ids)


def first_decimal(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """The first number in the text (digits, optional fraction), units ignored, rounded half away from zero."""
    num = F.regexp_extract(missing_to_null(c), r"(\d+(\.\d+)?)", 1)
    exact = F.when(num != "", num).try_cast("decimal(38,10)")
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")


def first_int(c: Column) -> Column:
    """The first run of digits as an integer; NULL if there is none."""
    digits = F.regexp_extract(missing_to_null(c), r"(\d+)", 1)
    return F.when(digits != "", digits).try_cast("int")


def parse_timestamp_ntz(c: Column) -> Column:
    """Text ``YYYY-MM-DD HH:MM:SS`` as a zone-free timestamp; NULL if missing or invalid."""
    t = F.trim(missing_to_null(c))
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def lower_trimmed(c: Column) -> Column:
    """Trimmed, lower-cased text, NULL when missing."""
    return F.lower(F.trim(missing_to_null(c)))


def lookup(mapping: dict, key: Column, value_type: str | None = None) -> Column:
    """Look a key up in a small fixed mapping held in the plan as a literal map."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v) if value_type is None else F.lit(v).cast(value_type)]
    return F.element_at(F.create_map(*pairs), key) if pairs else F.lit(None)

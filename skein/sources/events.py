"""Parsing of tab-separated news-event export lines.

An export line holds 58 tab-separated fields without quoting.  Parsing is one
projection: the line is split once, every field is validated with a pattern and
cast with ``try_cast``, and a reason column says why a line is rejected.  The
valid rows and the rejects come from the same projection, so a caller that
writes both scans the input once per output and nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.scalar import (
    blank_or_decimal,
    decimal_or_null,
    digits_or_zero,
    signed_int_or_null,
)

# Output names of the 58 fields, in field order.
_ACTOR = ["code", "name", "country_code", "known_group_code", "ethnic_code",
          "religion1_code", "religion2_code", "type1_code", "type2_code", "type3_code"]
_GEO = ["type", "fullname", "country_code", "adm1_code", "lat", "long", "feature_id"]

EVENT_FIELDS: list[str] = (
    ["global_event_id", "day", "month_year", "year", "fraction_date"]
    + [f"actor1_{a}" for a in _ACTOR]
    + [f"actor2_{a}" for a in _ACTOR]
    + ["is_root_event", "event_code", "event_base_code", "event_root_code", "quad_class",
       "goldstein_scale", "num_mentions", "num_sources", "num_articles", "avg_tone"]
    + [f"actor1_geo_{g}" for g in _GEO]
    + [f"actor2_geo_{g}" for g in _GEO]
    + [f"action_geo_{g}" for g in _GEO]
    + ["date_added", "source_url"]
)
assert len(EVENT_FIELDS) == 58

N_FIELDS = 58
# Field positions by parsing rule.
SIGNED_INT_FIELDS = {0: "bigint", 1: "int", 2: "int", 3: "int", 25: "int",
                     31: "int", 32: "int", 33: "int"}
DECIMAL_FIELDS = {4, 30, 34}
GEO_COORD_FIELDS = {39, 40, 46, 47, 53, 54}
DIGITS_OR_ZERO_FIELDS = {35, 41, 42, 48, 49, 55, 56}

EVENT_COLUMNS = EVENT_FIELDS + ["source_file", "line_no"]


def _typed_field(i: int, f: Column) -> Column:
    raw = F.get(f, i)
    if i in SIGNED_INT_FIELDS:
        return signed_int_or_null(raw, SIGNED_INT_FIELDS[i])
    if i in DECIMAL_FIELDS:
        return decimal_or_null(raw)
    if i in GEO_COORD_FIELDS:
        return blank_or_decimal(raw)
    if i in DIGITS_OR_ZERO_FIELDS:
        return digits_or_zero(raw)
    return raw


def _strict_fields() -> list[int]:
    return sorted(set(SIGNED_INT_FIELDS) | DECIMAL_FIELDS | GEO_COORD_FIELDS)


def parse_event_lines(lines: DataFrame, line_col: str = "line",
                      keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Parse export lines into typed fields plus a ``reject_reason`` column.

    ``reject_reason`` is NULL for a valid line, ``field_count`` when the line
    does not have exactly 58 fields, or ``bad_<field>`` for the first field
    that does not parse.  Columns named in ``keep`` are carried through.
    """
    # The split array is produced by a generator (one element), so predicate
    # pushdown cannot inline the split into every field check downstream.
    split = lines.select(*keep, F.explode(F.array(F.split(F.col(line_col), "\t", -1)))
                         .alias("_f"))
    f = F.col("_f")
    typed = [_typed_field(i, f).alias(EVENT_FIELDS[i]) for i in range(N_FIELDS)]
    reason = F.when(F.size(f) != N_FIELDS, F.lit("field_count"))
    for i in _strict_fields():
        reason = reason.when(_typed_field(i, f).isNull(), F.lit(f"bad_{EVENT_FIELDS[i]}"))
    return split.select(*typed, *keep, reason.alias("reject_reason"))


def events_from_lines(lines: DataFrame) -> DataFrame:
    """Valid events: one row per valid line, repeats included, 60 columns."""
    parsed = parse_event_lines(lines)
    return parsed.filter(F.col("reject_reason").isNull()).select(*EVENT_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: file, line number, reason and the raw text of bad lines."""
    parsed = parse_event_lines(lines, keep=("source_file", "line_no", "line"))
    return (parsed.filter(F.col("reject_reason").isNotNull())
            .select("source_file", "line_no", F.col("reject_reason").alias("reason"), "line"))

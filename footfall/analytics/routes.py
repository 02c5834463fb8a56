"""Frequent navigation patterns across site sections and their conversion rates."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    lit,
    transform,
)

from footfall.functions.exact import safe_divide
from footfall.functions.text import page_section
from footfall.operators.flatten import page_list, merge_session_parts
from footfall.operators.skew import detect_hot_keys, salted_join
from footfall.sources.scratch import Scratch, materialize

MIN_PERCENT = 1
MIN_SESSIONS = 10
_COUNT_COLUMNS = ("sessions", "converting_sessions")


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _build_section_sequences(session_rows: DataFrame) -> DataFrame:
    """Count sessions per section sequence, stored as the suffix (``ahead``) of an empty pattern."""
    sections = array_compact(
        transform(page_list("page_path")["page_path"], page_section)
    )
    sessions = merge_session_parts(
        session_rows, sections.alias("sections"), "converted"
    ).selectExpr(
        "flatten(array_compact(parts.sections)) AS visited",
        "array_contains(parts.converted, true) AS converted",
    )
    sequences = sessions.filter("size(visited) > 0").selectExpr(
        "string(NULL) AS pattern",
        "filter(visited, (section, place) -> NOT section <=> get(visited, place - 1)) AS ahead",
        "1 AS sessions",
        "int(converted) AS converting_sessions",
    )
    return _sum_counts(sequences, "pattern", "ahead")


def _extend_patterns(sequences: DataFrame) -> DataFrame:
    """Extend each pattern by each distinct suffix section, advancing past its first occurrence."""
    return sequences.withColumn("section", explode(array_distinct("ahead"))).selectExpr(
        "concat_ws('>', pattern, '/' || section) AS pattern",
        "slice(ahead, int(array_position(ahead, section)) + 1, size(ahead)) AS ahead",
        *_COUNT_COLUMNS,
    )


def navigation_patterns(
    session_rows: DataFrame,
    min_percent: int = MIN_PERCENT,
    min_sessions: int = MIN_SESSIONS,
) -> DataFrame:
    """Find frequent sequential patterns of two or more sections, allowing gaps.

    Uses prefix projection with one iteration per pattern length. Only frequent patterns are
    extended, and sessions with the same prefix and suffix are aggregated into one row.
    """
    with Scratch(session_rows.sparkSession) as scratch:
        sequences, levels = scratch.keep(_build_section_sequences(session_rows)), []
        total_sessions = sequences.agg(F.sum("sessions")).first()[0] or 0
        sessions = col("sessions")
        is_frequent = (100 * sessions >= min_percent * total_sessions) & (
            sessions >= min_sessions
        )
        while not levels or not sequences.isEmpty():
            candidates = _extend_patterns(sequences)
            frequent = scratch.keep(
                _sum_counts(candidates, "pattern").filter(is_frequent)
            )
            levels.append(frequent.withColumn("pattern_length", lit(len(levels) + 1)))
            extendable, hot_keys = candidates.filter(
                "size(ahead) > 0"
            ), detect_hot_keys(candidates, "pattern")
            projected = salted_join(
                extendable, frequent.select("pattern"), ["pattern"], "ahead", hot_keys
            )
            sequences = scratch.keep(_sum_counts(projected, "pattern", "ahead"))
        patterns = materialize(
            reduce(DataFrame.union, levels).filter("pattern_length > 1")
        )
    return patterns.select(
        "pattern",
        "pattern_length",
        "sessions",
        safe_divide("sessions", lit(total_sessions)).alias("support"),
        "converting_sessions",
        safe_divide("converting_sessions", "sessions").alias("conversion_rate"),
    )

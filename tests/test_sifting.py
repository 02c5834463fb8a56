"""Test that splitting by key bitmap preserves all rows and has no false negatives."""

from footfall.operators.sifting import split_by_key_bitmap
from tests.comparing import assert_same_rows
from tests.samples import table, values


def test_matches_composite_keys_with_different_column_types(spark):
    matched = [("a", 1), ("a", 1)]
    unmatched = [("a", 2), ("b", 1), (None, 3)]
    df = table(spark, "word string, bits bigint", matched + unmatched)
    candidates_df, unmatched_df = split_by_key_bitmap(
        df, table(spark, "word string, bits int", [("a", 1)]), "word", "bits"
    )
    assert_same_rows(values(candidates_df), matched)
    assert_same_rows(values(unmatched_df), unmatched)

"""Tests for pre-aggregating a batch of loads before sessionization."""

from hourlake.streaming import activity
from tests.comparison import assert_same_rows
from tests.rows import make_df, label, make_raw_row


def test_label_aggregation_avoids_sort_and_preserves_original_text(spark, capsys):
    # Synthetic malformed timestamp labels.
    malformed_labels = [
        "",
        "soon",
        "2024-01-15T",
        "2024-01-15T07",
        "2024-01-15T7:00",
        "2024-01-15 99:30",
    ]
    rows = [make_raw_row(hour=hour) for hour in (3, 3, 9, 23, 24, *malformed_labels)]
    ranges_df = activity._aggregate_label_ranges(
        make_df(spark, [*rows, make_raw_row(timestamp_hora=None)])
    )
    ranges_df.explain()
    assert "Sort" not in capsys.readouterr().out
    single_row_ranges = [
        (1, text, text) for text in (label(24), None, *malformed_labels)
    ]
    result_df = ranges_df.select("n_rows", "first_label", "last_label")
    assert_same_rows(result_df, [(4, label(3), label(23)), *single_row_ranges])

"""Tests for standardizing category spellings."""

from __future__ import annotations

from blotter.queries.common import load_all_incidents
from blotter.queries.quality import harmonize_categories
from blotter.sources.stores import read_source
from tests.made_up import analysis, report, write_tables

# (raw spelling, canonical spelling, row count)
SPELLINGS = {
    ("car theft", "Car_Theft", 1),
    ("Car_Theft", "Car_Theft", 50),
    ("　ｃａｒ_\t theft\n", "Car_Theft", 1),
    ("car-theft", "car-theft", 1),
    ("délit", "délit", 2),
    ("délit", "délit", 2),
    ("delit", "delit", 1),
    ("null", "NULL", 1),
    ("NULL", "NULL", 1),
    ("", None, 1),
    ("_ ", None, 1),
}


def test_variants_are_standardized_to_most_frequent_spelling_idempotently(
    spark, tmp_path, at_any_size
):
    analyses = [
        analysis(1, None),
        *(
            analysis(1, raw)
            for raw, _, row_count in SPELLINGS
            for _ in range(row_count)
        ),
    ]
    source = write_tables(tmp_path, reports=[report(1)], report_analysis=analyses)

    assert harmonize_categories(spark, source, target=source).count() == len(analyses)
    assert (
        set(map(tuple, read_source(spark, source, "category_spellings").collect()))
        == SPELLINGS
    )
    downstream_categories = {
        row.category for row in load_all_incidents(spark, source).collect()
    }
    assert downstream_categories == {
        canonical or "other" for _, canonical, _ in SPELLINGS
    }
    assert all(
        row.category == row.raw_category
        for row in harmonize_categories(spark, source).collect()
    )

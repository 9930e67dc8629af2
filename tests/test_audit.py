"""Audit checks against their reference SQL, on the small scale and on the odd-rows tables."""

import pytest

from orderlens.plans import audit as A
from tests.oracle import compare, duck

CHECKS = [
    (A.duplicate_row_ids, A.DUPLICATE_ROW_IDS_SQL),
    (A.duplicate_order_lines, A.DUPLICATE_ORDER_LINES_SQL),
    (A.duplicate_line_rows, A.DUPLICATE_LINE_ROWS_SQL),
    (A.exact_duplicates, A.EXACT_DUPLICATES_SQL),
    (A.null_counts, A.NULL_COUNTS_SQL),
    (A.category_spellings, A.CATEGORY_SPELLINGS_SQL),
    (A.label_conflicts, A.LABEL_CONFLICTS_SQL),
    (A.category_pairs, A.CATEGORY_PAIRS_SQL),
    (A.ship_delay_stats, A.SHIP_DELAY_STATS_SQL),
    (A.ship_delay_outliers, A.SHIP_DELAY_OUTLIERS_SQL),
    (A.date_coverage, A.DATE_COVERAGE_SQL),
    (A.monthly_volume, A.MONTHLY_VOLUME_SQL),
    (A.numeric_sanity, A.NUMERIC_SANITY_SQL),
    (A.sales_sigma_outliers, A.SIGMA_OUTLIERS_SQL),
    (A.context_outliers, A.CONTEXT_OUTLIERS_SQL),
    (A.state_region_conflicts, A.STATE_REGION_CONFLICTS_SQL),
    (A.state_region_counts, A.STATE_REGION_COUNTS_SQL),
    (A.city_region_conflicts, A.CITY_REGION_CONFLICTS_SQL),
    (A.postal_format, A.POSTAL_FORMAT_SQL),
    (A.postal_lengths, A.POSTAL_LENGTHS_SQL),
    (A.invalid_postal_samples, A.INVALID_POSTAL_SAMPLES_SQL),
    (A.postal_geo_conflicts, A.POSTAL_GEO_CONFLICTS_SQL),
    (A.high_discount_high_margin, A.HIGH_DISCOUNT_HIGH_MARGIN_SQL),
    (A.discount_bins, A.DISCOUNT_BINS_SQL),
    (A.margin_range, A.MARGIN_RANGE_SQL),
    (A.worst_margins, A.WORST_MARGINS_SQL),
    (A.discount_bands, A.DISCOUNT_BANDS_SQL),
    (A.ship_mode_delays, A.SHIP_MODE_DELAYS_SQL),
    (A.order_date_span, A.ORDER_DATE_SPAN_SQL),
    (A.order_geo_conflicts, A.ORDER_GEO_CONFLICTS_SQL),
    (A.order_customer_conflicts, A.ORDER_CUSTOMER_CONFLICTS_SQL),
    (A.product_id_conflicts, A.PRODUCT_ID_CONFLICTS_SQL),
    (A.product_name_support, A.PRODUCT_NAME_SUPPORT_SQL),
    (A.product_name_conflicts, A.PRODUCT_NAME_CONFLICTS_SQL),
    (A.product_conflict_crosstab, A.PRODUCT_CONFLICT_CROSSTAB_SQL),
    (A.product_segments, A.PRODUCT_SEGMENTS_SQL),
    (A.preview, A.PREVIEW_SQL),
    (A.row_count, A.ROW_COUNT_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("fn,sql", CHECKS, ids=[f.__name__ for f, _ in CHECKS])
def test_check_matches_reference_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    ok, msg = compare(fn(spark, folder), duck(folder), sql)
    assert ok, msg


def test_raw_schema_lists_21_columns(spark, small_dir):
    rows = A.raw_schema(spark, small_dir).orderBy("position").collect()
    assert [r.column_name for r in rows][:3] == ["row_id", "order_id", "order_date"]
    assert len(rows) == 21

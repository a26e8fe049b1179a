"""Each exact job against its SQL statement, on the regular and the odd tables."""

import pytest

from shelfcast.jobs import audits, deliveries, encoding, tables
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = {
    "training_table": (tables.training_table_build, tables.LABELLED_ROWS_SQL, None),
    "snapshot_as_of": (tables.training_snapshot_as_of, tables.SNAPSHOT_AS_OF_SQL, None),
    "current_table": (tables.sales_history_upsert, tables.CURRENT_TABLE_SQL, None),
    "published_versions": (tables.published_history_versions, tables.PUBLISHED_VERSIONS_SQL, [0, 1]),
    "training_projection": (tables.training_projection, tables.TRAINING_PROJECTION_SQL, None),
    "scoring_projection": (tables.scoring_projection, tables.SCORING_PROJECTION_SQL, None),
    "row_preview": (tables.row_preview, tables.ROW_PREVIEW_SQL, None),
    "scorable_requests": (tables.scoring_table_build, tables.SCORABLE_REQUESTS_SQL, None),
    "vocabulary": (encoding.category_vocabulary, encoding.VOCABULARY_SQL, None),
    "category_index": (encoding.category_indexing, encoding.CATEGORY_INDEX_SQL, None),
    "category_index_keep": (encoding.category_indexing_keep_unseen, encoding.CATEGORY_INDEX_KEEP_SQL, None),
    "one_hot": (encoding.one_hot_encoding, encoding.ONE_HOT_SQL, None),
    "keyed_split": (encoding.keyed_holdout_split, encoding.KEYED_SPLIT_SQL, None),
    "slot_layout": (encoding.feature_slot_layout, encoding.SLOT_LAYOUT_SQL, None),
    "null_audit": (audits.input_null_audit, audits.NULL_AUDIT_SQL, None),
    "exact_duplicates": (audits.exact_duplicate_rows, audits.EXACT_DUPLICATES_SQL, None),
    "conflicting_versions": (audits.conflicting_versions, audits.CONFLICTING_VERSIONS_SQL, None),
    "late_arrivals": (audits.late_arrival_report, audits.LATE_ARRIVALS_SQL, None),
    "outlet_consistency": (audits.outlet_attribute_consistency, audits.OUTLET_CONSISTENCY_SQL, None),
    "unseen_values": (audits.unseen_scoring_categories, audits.UNSEEN_VALUES_SQL, None),
    "share_drift": (audits.vocabulary_drift, audits.SHARE_DRIFT_SQL, [0, 1]),
    "missing_references": (audits.reference_integrity, audits.MISSING_REFERENCES_SQL, None),
    "top_items": (audits.approx_top_items, audits.TOP_ITEMS_SQL, None),
    "label_summary": (audits.label_summary_by_segment, audits.LABEL_SUMMARY_SQL, [0, 1]),
    "numeric_profile": (audits.column_profile, audits.NUMERIC_PROFILE_SQL, [0]),
    "delivered_rows": (deliveries.csv_delivery_ingest, deliveries.DELIVERED_ROWS_SQL, [0, 1]),
    "malformed_lines": (deliveries.malformed_csv_lines, deliveries.MALFORMED_LINES_SQL, [0, 1]),
    "file_types": (deliveries.csv_schema_inference, deliveries.FILE_TYPES_SQL, None),
    "type_drift": (deliveries.csv_type_drift, deliveries.TYPE_DRIFT_SQL, None),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, name, folder):
    job, sql, key_cols = CASES[name]
    base = data_dir(folder)
    df = job(spark, base)
    cols, expected = duck(base, sql)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, rel=1e-9, key_cols=key_cols)

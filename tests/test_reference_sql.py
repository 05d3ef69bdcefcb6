"""Every query with a reference SQL statement returns the same rows as DuckDB running it."""

import pytest

from compare import data_dir, diff, duckdb_rows
from tablegraph.plans import directory_lines, identities, markets, other_tables, physicians, providers, registry, releases, streams
from tablegraph.plans.reference_sql import available, reference_sql

MODULES = (providers, directory_lines, registry, streams, other_tables, physicians, releases, markets, identities)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("sf", ["sf0.01"])
def test_matches_reference_sql(spark, name, sf):
    folder = data_dir(sf)
    cols, expected = duckdb_rows(reference_sql(name), folder)
    df = job(name)(spark, folder)
    assert list(df.columns) == cols
    got = [tuple(r) for r in df.collect()]
    problems = diff(got, expected)
    assert not problems, problems


ODD_CHECKS = [
    "provider_column_profile", "distinct_rows", "csv_file_audit", "provider_lines_clean", "hospital_name_mismatch",
    "vertex_property_conflicts", "physician_filter", "physician_rule_breakdown", "duplicate_row_report",
    "provider_clean", "parse_id_column", "parse_numeric_column", "column_value_counts", "column_distinct_count",
    "column_numeric_mean", "column_top_values", "raw_column_profile", "profile_by_state", "profile_by_group_practice",
    "group_practice_edges", "hospital_edges", "vertex_id_collisions", "group_member_count_check",
    "hospital_affiliation_unknown_ccn", "csv_scan", "csv_drop_header_rows", "csv_ragged_line_quarantine",
    "provider_lines_load", "hospital_registry_profile", "orders_column_profile", "hospital_vertex_property_conflicts",
    "group_practice_churn", "provider_history", "hospital_affiliation_repair", "hospital_shared_physicians", "physician_directory",
    "group_practice_page_rank_trend", "group_practice_component_updates",
    "practice_market_concentration", "release_column_drift", "provider_identity_resolution",
]

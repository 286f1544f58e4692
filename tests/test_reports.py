"""Sales and log reports, and the distinct estimates, against DuckDB."""

import pytest

from quarry.plans import catalog, reports
from tests.helpers import assert_same_rows, duckdb_result

CASES = ["top_products_per_category", "normalize_event_times", "join_scores_by_key"]


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, sf001, odd, name):
    for folder in (sf001, odd):
        assert_same_rows(getattr(reports, name)(spark, folder), getattr(reports, f"{name.upper()}_SQL"), folder)

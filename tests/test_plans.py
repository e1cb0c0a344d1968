"""Every plan with reference SQL returns the same columns and rows as DuckDB."""

import pytest

from quayside.plans import objects, tables, text
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


def test_apply_schema_matches_sql(spark, sample):
    assert_matches_sql(
        objects.apply_schema(spark, sample), objects.TYPED_OBJECT_SQL, sample
    )


def test_revenue_report_matches_sql(spark, sample):
    assert_matches_sql(
        tables.warehouse_sql_join(spark, sample), tables.REVENUE_SQL, sample
    )

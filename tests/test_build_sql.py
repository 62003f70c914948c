"""The Spark builds return the same rows as the plain-SQL statement of each rule."""

import pytest

from macrotrade.plans import bronze, gold, silver
from macrotrade.plans.sql_statements import SQL_STATEMENTS
from tests.helpers import assert_same_rows, duck, rows_of_spark

PLANS = {
    "trade_raw_load": bronze.trade_raw_load,
    "sheet_file_quarantine": bronze.sheet_file_quarantine,
    "trade_value_rejects": bronze.trade_value_rejects,
    "fx_daily_load": bronze.fx_daily_load,
    "product_dict_raw_load": bronze.product_dict_raw_load,
    "trade_country_monthly_build": silver.trade_country_monthly_build,
    "trade_product_monthly_build": silver.trade_product_monthly_build,
    "fx_monthly_build": silver.fx_monthly_build,
    "product_groups_build": silver.product_groups_build,
    "product_subgroups_build": silver.product_subgroups_build,
    "trade_summary_build": gold.trade_summary_build,
    "trade_product_location_build": gold.trade_product_location_build,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_sql_statements(spark, name, scale):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.exists(os.path.join(root, "trade_sheet_rows.parquet")):
        root = os.path.join(os.environ["TEST_DATA_DIR"], "..", scale)
    df = PLANS[name](spark, root)
    con = duck(root)
    rel = con.sql(SQL_STATEMENTS[name])
    expected = rel.fetchall()
    assert list(rel.columns) == df.columns, name
    assert_same_rows(rows_of_spark(df), expected, label=name)

"""Cases of the partner mix, the gaps in the trade summary and the trade vintages."""

import datetime as dt

from pyspark.sql import functions as F

from macrotrade.plans import bronze, silver, trade_reports
from macrotrade.sources.tables import landed
from tests.helpers import assert_same_rows, rows_of_spark


def test_partner_mix_counts_a_respelled_subgroup_once(spark):
    monthly = spark.createDataFrame(
        [("A", "01", 2023, 30.0), ("A", "02", 2023, 10.0), ("A", "01", 2024, 5.0), ("A", "01", 2024, 15.0),
         ("A", "99", 2024, 20.0), ("nowhere", "01", 2024, 9.0)],
        "group_label string, product_id string, year int, export_value_month double")
    subgroups = spark.createDataFrame(
        [("01", y, name, 1) for y in (2023, 2024) for name in ("meat", "Meat")] + [("02", 2023, "fish", 2)],
        "product_id string, year int, subgroup_eng string, id_group int")
    groups = spark.createDataFrame([(1, 2023, "I"), (1, 2024, "I"), (2, 2023, "II")],
                                   "id_group int, year int, group_name string")
    spellings = spark.createDataFrame([("A", 7)], "name_for_stg string, country_id int")
    countries = spark.createDataFrame([(7, "Alpha")], "country_id int, name_en string")
    rows = trade_reports.partner_mix_from(monthly, subgroups, groups, spellings, countries).collect()
    assert {tuple(r) for r in rows} == {
        (7, "Alpha", 2023, "I", 30.0, 0.75, None), (7, "Alpha", 2023, "II", 10.0, 0.25, None),
        (7, "Alpha", 2024, "I", 20.0, 0.5, 0.75), (7, "Alpha", 2024, None, 20.0, 0.5, None)}


def test_summary_gaps_count_each_row_once(spark):
    day = dt.date(2024, 1, 1)
    summary = spark.createDataFrame(
        [("A", day, 1, 40.0, 1.0, 2.0), ("A", day, None, None, 3.0, None), ("A", day, 1, None, None, None),
         (None, day, None, 40.0, None, None)],
        "country string, date date, country_id int, median_rate_to_uah double, "
        "export_value_month double, import_value_month double")
    rows = {tuple(r) for r in trade_reports.summary_gaps_from(summary).collect()}
    assert rows == {("A", day, 1, 2, 3.0, None), (None, day, 1, 0, None, None)}


def test_vintages_equal_builds_from_what_had_landed(spark, root_smoke):
    sheet = landed(spark, root_smoke, "trade_sheet_rows")
    found = trade_reports.trade_vintages(spark, root_smoke).collect()
    months = sorted({r.vintage for r in found})
    for month in (months[1], months[len(months) // 2], months[-1]):
        seen = bronze.trade_raw_from_rows(sheet.filter(F.col("landed_at") < F.add_months(F.lit(month), 1)))
        want = (silver.trade_country_monthly_from_raw(seen).filter("coalesce(trim(country), '') <> 'ВСЬОГО:'")
                .groupBy("date").agg(F.sum("export_value_month"), F.sum("import_value_month"),
                                     F.count_distinct("series")))
        assert_same_rows([tuple(r)[1:] for r in found if r.vintage == month], rows_of_spark(want))

"""Declared schemas of the landed inputs and of the tables the library writes."""

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
DATE, TS = T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CELLS = T.ArrayType(S, True)

# Landed inputs.
TRADE_SHEET_ROWS = _struct(("source_file", S), ("landed_at", TS), ("row_idx", L), ("cells", CELLS))
TRADE_LANDINGS = _struct(("source_file", S), ("landed_at", TS), ("row_count", L))
WORKBOOK_FILES = _struct(("file_id", L), ("source_file", S), ("landed_at", TS), ("content", T.BinaryType()))
DICT_SHEET_ROWS = _struct(("source_file", S), ("year", I), ("landed_at", TS), ("row_idx", L),
                          ("cells", CELLS))
LINK_PAGES = _struct(("page_id", L), ("url", S), ("fetched_at", TS), ("html", S))
TABLE_PAGES = LINK_PAGES
RATE_FEED = _struct(("feed_id", L), ("load_date", DATE), ("fetched_at", TS), ("body", S))
RUN_REPORTS = _struct(("report_id", L), ("run_date", DATE), ("written_at", TS), ("body", S))
ETL_LOG = _struct(("log_id", L), ("etl_date", DATE), ("source_name", S), ("records_loaded", L),
                  ("status", S), ("message", S), ("runtime_seconds", D), ("executed_at", TS))
COUNTRY_LIST = _struct(("country_id", I), ("alpha2", S), ("alpha3", S), ("name_short", S),
                       ("name_official", S), ("name_en", S), ("name_for_stg", S))
COUNTRY_SPELLINGS = _struct(("id_cnt", I), ("country_id", I), ("name_for_stg", S), ("name_en", S))

LANDED = {
    "trade_sheet_rows": TRADE_SHEET_ROWS,
    "trade_landings": TRADE_LANDINGS,
    "workbook_files": WORKBOOK_FILES,
    "dict_sheet_rows": DICT_SHEET_ROWS,
    "link_pages": LINK_PAGES,
    "table_pages": TABLE_PAGES,
    "rate_feed": RATE_FEED,
    "run_reports": RUN_REPORTS,
    "etl_log": ETL_LOG,
    "country_list": COUNTRY_LIST,
    "country_spellings": COUNTRY_SPELLINGS,
}

# Element of a daily rate payload; other keys of the objects are ignored.
RATE_FEED_ELEMENT = "array<struct<cc:string,txt:string,rate:double>>"

# Model-build run report; only the result list is read.
RUN_REPORT_BODY = (
    "struct<results:array<struct<unique_id:string,status:string,execution_time:double,"
    "message:string,adapter_response:struct<rows_affected:bigint>>>>"
)

# Audit log rows appended by every load.
LOAD_LOG = _struct(("etl_date", DATE), ("source_name", S), ("records_loaded", L), ("status", S),
                   ("message", S), ("runtime_seconds", D), ("executed_at", T.TimestampType()))

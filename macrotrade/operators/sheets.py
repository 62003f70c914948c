"""Report sheets to tidy rows.

A sheet arrives as ``(source_file, landed_at, row_idx, cells)`` rows. Row order
inside a file carries meaning (a section header governs the rows below it), so
every per-file step runs as a window partitioned by the file's landing and
ordered by ``row_idx``. Those windows share one partitioning, so the per-file
steps cost a single shuffle (see ``gather_sheets``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrotrade.functions.dates import ANNUAL_COLUMN_UA
from macrotrade.functions.text import blank_to_null, starts_with_digit, strip_unicode

FILE, LANDED, ROW, CELLS = "source_file", "landed_at", "row_idx", "cells"

# Marker of the report's total row ("TOTAL:" with its leading space). Data
# starts at the first row holding it.
TOTAL_MARKER = " ВСЬОГО:"

# Sheet rows that a task can sort in little memory, and the most tasks that Spark shuffles
# rows to without sorting them first (spark.shuffle.sort.bypassMergeThreshold).
SORTED_ROWS, UNSORTED_TASKS = 200_000, 200


def file_window(file_cols=(FILE, LANDED)) -> Window:
    return Window.partitionBy(*file_cols)


def dedupe_copies(rows: DataFrame, keys=(FILE, LANDED, ROW)) -> DataFrame:
    """Collapse repeated deliveries of the same sheet row.

    The de-duplication is an aggregate keyed by (file, landing, row) with a
    map-side partial step, so a landing delivered many times collapses before
    it is shuffled and its rows spread over tasks by row.
    """
    return rows.dropDuplicates(list(keys))


def latest_landing(rows: DataFrame, file_col: str = FILE, landed_col: str = LANDED,
                   row_col: str = ROW) -> DataFrame:
    """Rows of each file's latest landing, each sheet row once.

    The latest landing per file is a small partial aggregate; it is joined back
    on ``(file, landed_at)`` so that later per-file windows partitioned by the
    same pair need no further shuffle.
    """
    rows = dedupe_copies(rows, (file_col, landed_col, row_col))
    latest = rows.groupBy(file_col).agg(F.max(landed_col).alias(landed_col))
    return rows.join(latest, [file_col, landed_col], "left_semi")


def any_cell_contains(cells: Column | str, text: str) -> Column:
    """True when any cell contains ``text``; null cells count as not containing it."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    return F.coalesce(F.exists(cells, lambda x: F.coalesce(x.contains(text), F.lit(False))),
                      F.lit(False))


def cut_at_marker(rows: DataFrame, marker: str = TOTAL_MARKER,
                  file_cols=(FILE, LANDED)) -> DataFrame:
    """Per file, keep rows from the first one in which any cell contains ``marker``.

    The marker row itself stays; files without the marker give no rows.
    """
    first = F.min(F.when(any_cell_contains(CELLS, marker), F.col(ROW))).over(file_window(file_cols))
    return (rows.withColumn("_first_marker", first)
            .filter(F.col(ROW) >= F.col("_first_marker")).drop("_first_marker"))


def gather_sheets(rows: DataFrame, by=("series", "year"), gathered: bool = False) -> DataFrame:
    """Bring together the workbooks that are equal in ``by``, each sheet row once.

    ``by`` must follow from the file name. Windows, groups and joins whose keys include
    these columns then run in place: this is the only shuffle of whole sheets. Rows read
    from buckets of ``by`` are ``gathered`` already and need none.
    """
    again = F.lag(ROW).over(Window.partitionBy(*by, FILE, LANDED).orderBy(ROW)).eqNullSafe(F.col(ROW))
    rows = rows if gathered else spread_sheets(rows, by)
    return rows.withColumn("_again", again).filter(~F.col("_again")).drop("_again")


def spread_sheets(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Shuffle sheet rows by ``by``, to so many tasks that each can sort its rows in memory.

    Rows are counted first, which reads none of their columns. The session's number of
    shuffle partitions holds where it is larger.
    """
    tasks = min(rows.count() // SORTED_ROWS, UNSORTED_TASKS)
    if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(tasks, *by)
    return rows.repartition(*by)


def sheet_verdicts(rows: DataFrame, odd_width: str = "odd_width", marked: str = "marked",
                   file_cols=(FILE, LANDED)) -> DataFrame:
    """Add ``reject_reason`` (null for good files) and ``_first_marker`` to every row.

    Reasons in order: 'no_period' (file name has no period), 'bad_width' (``odd_width``
    holds for a row), 'no_marker' (``marked`` holds for none).
    """
    w = file_window(file_cols)
    rows = rows.withColumns({"_first_marker": F.min(F.when(F.col(marked), F.col(ROW))).over(w),
                             "_odd": F.max(odd_width).over(w)})
    reason = (F.when(F.col("period") == "unknown", "no_period").when(F.col("_odd"), "bad_width")
              .when(F.col("_first_marker").isNull(), "no_marker"))
    return rows.withColumn("reject_reason", reason).drop("_odd")


def quarantine_bad_files(rows: DataFrame, reason_col: str = "reject_reason"
                         ) -> tuple[DataFrame, DataFrame]:
    """(rows of accepted files, one row per rejected file landing with its reason)."""
    good = rows.filter(F.col(reason_col).isNull())
    rejects = (rows.filter(F.col(reason_col).isNotNull())
               .groupBy(FILE, LANDED).agg(F.count(F.lit(1)).alias("rows"),
                                          F.first(reason_col).alias("reason")))
    return good, rejects


def tag_source(rows: DataFrame, file_col: str = FILE) -> DataFrame:
    """Add the file's series folder, period, year and first-of-month date."""
    from macrotrade.functions.dates import (
        folder_name, month_start_from_period, period_from_filename,
    )
    period = period_from_filename(file_col)
    return rows.withColumns({
        "series": folder_name(file_col),
        "period": period,
        "year": F.when(period != "unknown", F.substring(period, 1, 4).cast("int")),
        "date": month_start_from_period(period),
    })


def unpivot_months(wide: DataFrame, id_col: str, drop: tuple[str, ...] = (ANNUAL_COLUMN_UA,),
                   name_col: str = "month_ua", value_col: str = "value") -> DataFrame:
    """A wide table (one column per month) to one row per id and month; nulls are kept.

    Columns named in ``drop`` (the annual total) are left out first.
    """
    kept = wide.drop(*[c for c in drop if c in wide.columns])
    months = [c for c in kept.columns if c != id_col]
    return kept.unpivot([id_col], months, name_col, value_col)


def name_by_position(rows: DataFrame, names: list[str | None], cells_col: str = CELLS) -> DataFrame:
    """Name cells by position; ``None`` in ``names`` skips that cell."""
    picked = [F.get(F.col(cells_col), i).alias(n) for i, n in enumerate(names) if n]
    return rows.select("*", *picked)


def mark_detail_rows(label: Column | str) -> Column:
    """The untrimmed label on detail rows (first non-space character a digit), else null."""
    label = F.col(label) if isinstance(label, str) else label
    return F.when(starts_with_digit(label), label)


def fill_section_header(rows: DataFrame, label_col: str, out_col: str,
                        file_cols=(FILE, LANDED)) -> DataFrame:
    """Carry the latest section header down onto the detail rows below it.

    A non-null label whose first non-space character is not a digit opens a
    section. Detail rows get the trimmed header of the latest section above
    them in the same file; headers, null-label rows and rows before any header
    get null. A null row does not end a section.
    """
    label = F.col(label_col)
    is_detail = starts_with_digit(label)
    is_header = label.isNotNull() & ~is_detail
    w = (Window.partitionBy(*file_cols).orderBy(ROW)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = F.last(F.when(is_header, strip_unicode(label)), ignorenulls=True).over(w)
    return rows.withColumn(out_col, F.when(label.isNotNull() & is_detail, carried))


def split_hierarchy(df: DataFrame, parent_col: str = "group_label",
                    detail_col: str = "product_name") -> tuple[DataFrame, DataFrame]:
    """(parent rows, detail rows): parents have both columns null, details both set."""
    parents = df.filter(F.col(parent_col).isNull() & F.col(detail_col).isNull())
    details = df.filter(F.col(parent_col).isNotNull() & F.col(detail_col).isNotNull())
    return parents, details


def promote_header(rows: DataFrame, key_cols=("page_id",), cells_col: str = CELLS,
                   header_idx: int = 0) -> DataFrame:
    """Attach the header row's cells (row ``header_idx`` of each file) as ``header``.

    The header table holds one row per file, a fraction of the data; it is
    joined on the file key, so both sides shuffle on the key and AQE may turn
    the join into a broadcast once it has measured the header side.
    """
    header = (rows.filter(F.col(ROW) == header_idx)
              .select(*key_cols, F.col(cells_col).alias("header")))
    return rows.filter(F.col(ROW) != header_idx).join(header, list(key_cols), "inner")


def unpivot_cells(rows: DataFrame, keep: list[str], header_col: str = "header",
                  cells_col: str = CELLS, skip_first: int = 1,
                  name_col: str = "column_name", value_col: str = "value",
                  drop_names: tuple[str, ...] = ()) -> DataFrame:
    """Wide rows to long: one row per (row, header cell) after the first ``skip_first``.

    Columns named in ``drop_names`` (such as an annual-total column) are left
    out. Null values are kept.
    """
    zipped = F.arrays_zip(F.col(header_col).alias("n"), F.col(cells_col).alias("v"))
    pairs = F.slice(zipped, F.lit(skip_first + 1), F.greatest(F.size(zipped), F.lit(0)))
    if drop_names:
        pairs = F.filter(pairs, lambda p: ~p["n"].isin(list(drop_names)) | p["n"].isNull())
    return (rows.select(*keep, F.posexplode(pairs).alias("_pos", "_pair"))
            .select(*keep, (F.col("_pos") + skip_first).alias("cell_idx"),
                    F.col("_pair.n").alias(name_col), F.col("_pair.v").alias(value_col)))


def blank_label(cells_col: str = CELLS, idx: int = 0) -> Column:
    """Cell ``idx`` as a label: null when null or only whitespace."""
    return blank_to_null(F.get(F.col(cells_col), idx))


def union_files(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name, padding missing columns with nulls."""
    if not frames:
        raise ValueError("union_files needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)

"""Tables, comments and the meta box of tokenized pages.

Every page's facts sit in one row (arrays of comments, tables, rows and cells), so
per-page work such as locating a table, expanding column spans, keeping the first
row of each season or summing a career is a projection with higher-order functions:
it needs no shuffle. Row-level outputs are produced with ``explode``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions import columns as C

SEASON_TABLE_ID = "receiving_and_rushing"
# What a job needs of a page (see ``tokenize_page``) that reads the visible season table alone, or
# that table with honors and the meta box.
SEASONS_ONLY = {"table_ids": [SEASON_TABLE_ID], "commented": False, "needles": [], "meta": False}
SEASONS_AND_HONORS = SEASONS_ONLY | {"needles": ["Recognition"], "meta": True}
LOOKUP_MODES = ("visible", "comment_by_id", "wrapper_comment", "visible_then_comment")
FOUR_DIGITS = r"^[0-9]{4}$"


def first(arr: Column) -> Column:
    return F.get(arr, 0)


def last(arr: Column) -> Column:
    return F.try_element_at(arr, F.lit(-1))


# -- comments ----------------------------------------------------------------

def first_comment_containing(needle: str) -> Column:
    return first(F.filter("comments", lambda c: c.text.contains(needle)))


def explode_array(df: DataFrame, column: str, key: str = "player_id") -> DataFrame:
    """One row ``r`` per element of a computed array column.

    ``explode_outer`` plus a NULL filter, because for ``explode`` the optimizer infers a
    non-empty-array filter and pushes it below the projections, computing the whole
    array expression a second time.
    """
    return df.select(key, F.explode_outer(column).alias("r")).filter(F.col("r").isNotNull())


def rows_where(df: DataFrame, cond: Column, value: Column, key: str = "player_id") -> DataFrame:
    """(key, r) for rows where ``cond`` holds, ``r`` being the computed struct ``value``.

    A plain filter on a computed column is pushed below the projection with the whole
    expression copied into it, so the expression runs twice; a zero-or-one element array
    exploded this way keeps a single evaluation.
    """
    return explode_array(df.select(key, F.when(cond, F.array(value)).alias("_kept")), "_kept", key)


# -- locating a table --------------------------------------------------------

def visible_table(table_id: str) -> Column:
    return first(
        F.filter("tables", lambda t: t.comment_idx.isNull() & (t.table_id == table_id))
    )


def table_in_first_matching_comment(table_id: str) -> Column:
    idx = first_comment_containing(table_id).comment_idx
    return first(F.filter("tables", lambda t: (t.comment_idx == idx) & (t.table_id == table_id)))


def table_in_wrapper_comment(table_id: str) -> Column:
    idx = first(F.filter("wrappers", lambda w: w.div_id == f"all_{table_id}")).comment_idx
    return first(F.filter("tables", lambda t: t.comment_idx == idx))


def first_commented_table(table_id: str) -> Column:
    return first(
        F.filter("tables", lambda t: t.comment_idx.isNotNull() & (t.table_id == table_id))
    )


def locate_table(mode: str = "visible", table_id: str = SEASON_TABLE_ID) -> Column:
    """The table a lookup rule picks (a struct of the ``tables`` element), or NULL."""
    if mode == "visible":
        return visible_table(table_id)
    if mode == "comment_by_id":
        return table_in_first_matching_comment(table_id)
    if mode == "wrapper_comment":
        return table_in_wrapper_comment(table_id)
    if mode == "visible_then_comment":
        return F.coalesce(visible_table(table_id), first_commented_table(table_id))
    raise ValueError(f"unknown lookup mode {mode!r}; expected one of {LOOKUP_MODES}")


# -- rows and cells -----------------------------------------------------------

def section_rows(table: Column, section: str) -> Column:
    return F.filter(table.rows, lambda r: r.section == section)


MAX_LISTED_SPAN = 1_000_000  # columns that one cell can add to an array of names


def _start(row: Column, i: Column) -> Column:
    """The first column of a row's cell number ``i``."""
    return F.coalesce(F.get(row.starts, i), i.cast("long"))


def cell_text(row: Column, at: Column | int) -> Column:
    """Text of the cell that covers column ``at``; NULL when none does."""
    at = F.lit(at).cast("long") if isinstance(at, int) else at
    covering = F.filter(row.cells, lambda c, i: (_start(row, i) <= at) & (at < _start(row, i) + c.colspan))
    place = F.least(at, F.lit((1 << 31) - 1)).cast("int")
    return F.when(row.starts.isNull(), F.get(row.cells, place).text).otherwise(first(covering).text)


def header_cells(table: Column) -> Column:
    """Cells of the last head row as (name, start, span), found by position and never expanded."""
    row = last(section_rows(table, "head"))
    return F.transform(row.cells, lambda c, i: F.struct(
        c.text.alias("name"), _start(row, i).alias("start"), c.colspan.cast("long").alias("span")))


def header_width(table: Column) -> Column:
    """Columns of the widest head row."""

    def width(row):
        return F.coalesce(last(row.starts) + last(row.cells).colspan, F.size(row.cells).cast("long"))

    return F.array_max(F.transform(section_rows(table, "head"), width))


def listed_header(table: Column) -> Column:
    """``header_cells`` and, without a name, the columns that only a wider head row covers."""
    cells, width = header_cells(table), header_width(table)
    end = F.coalesce(last(cells).start + last(cells).span, F.lit(0).cast("long"))
    pad = F.struct(F.lit(None).cast("string").alias("name"), end.alias("start"), (width - end).alias("span"))
    return F.concat(cells, F.when(width > end, F.array(pad)).otherwise(F.array().cast("array<struct<name:string,start:long,span:long>>")))


def header_names(table: Column) -> Column:
    """The column names as an array, each repeated over its span (up to ``MAX_LISTED_SPAN`` times)."""
    return F.flatten(F.transform(
        listed_header(table), lambda c: F.array_repeat(c["name"], F.least(c.span, F.lit(MAX_LISTED_SPAN)).cast("int"))))


def name_index(header: Column, name: str, ignore_case: bool = False, after: int = 0) -> Column:
    """The first column from ``after`` on called ``name`` (0-based); -1 when there is none."""

    def matches(c):
        text = F.lower(c["name"]) if ignore_case else c["name"]
        return (text == (name.lower() if ignore_case else name)) & (c.start + c.span > after)

    found = first(F.filter(header, matches)).start
    return F.when(found.isNull(), F.lit(-1)).otherwise(F.greatest(found, F.lit(after))).cast("long")


def cell_by_stat(cells: Column, stat: str) -> Column:
    """Text of the first cell with ``data-stat`` equal to ``stat``."""
    return first(F.filter(cells, lambda c: c.data_stat == stat)).text


def season_columns(header: Column, width: Column, named: str = "exact") -> dict:
    """Where the career jobs find each field (0-based column, -1 when absent).

    ``exact``: G, Rec and AV by exact name, receiving yards and TDs at columns 9 and 11.
    ``any_case``: the first columns named g, rec, yds, td and av in any case.
    """
    if named == "any_case":
        return {f: name_index(header, f, True) for f in ["g", "rec", "yds", "td", "av"]}

    def fixed(i):
        return F.when(width > i, F.lit(i)).otherwise(F.lit(-1)).cast("long")

    return {
        "g": name_index(header, "G"),
        "rec": name_index(header, "Rec"),
        "yds": fixed(9),
        "td": fixed(11),
        "av": name_index(header, "AV"),
    }


def named_rows(rows: Column, fields: dict) -> Column:
    """Rows as structs of (row_idx, row_class, season, <fields>) texts, found by column."""
    return F.transform(rows, lambda r: F.struct(
        r.row_idx.alias("row_idx"),
        r.row_class.alias("row_class"),
        cell_text(r, 0).alias("season"),
        *[cell_text(r, at).alias(name) for name, at in fields.items()],
    ))


def clean_rows(rows: Column, fields: list[str]) -> Column:
    """Four-digit seasons, first occurrence of each, with numbers and text flags per field.

    A four-digit season's first position among all rows is also its first among the real
    seasons, so one pass over ``rows`` with its season list keeps the first of each.
    """
    seasons = F.transform(rows, lambda r: r.season)
    firsts = F.filter(
        rows,
        lambda r, i: F.coalesce(r.season.rlike(FOUR_DIGITS), F.lit(False))
        & (F.array_position(seasons, r.season) == i + 1),
    )
    return F.transform(
        firsts,
        lambda r: F.struct(
            r.season.cast("int").alias("season"),
            r.row_idx.alias("row_idx"),
            *[C.cell_number(r[f]).alias(f) for f in fields],
            *[C.cell_is_text(r[f]).alias(f"{f}_text") for f in fields],
        ),
    )


def sum_or_zero(rows: Column, field: str) -> Column:
    """Sum of the numeric cells; 0 when none is numeric."""
    return F.aggregate(rows, F.lit(0).cast("long"), lambda acc, r: acc + F.coalesce(r[field], F.lit(0).cast("long")))


def sum_or_null(rows: Column, field: str) -> Column:
    """Sum of the numeric cells; NULL when none is numeric."""
    return F.aggregate(
        rows,
        F.lit(None).cast("long"),
        lambda acc, r: F.when(r[field].isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast("long")) + r[field]),
    )


def with_season_table(parsed: DataFrame, mode: str = "visible", named: str = "exact",
                      table_id: str = SEASON_TABLE_ID) -> DataFrame:
    """Add ``season_table``, ``header`` (its cells), ``col_idx`` (struct of field positions),
    ``season_rows`` (body rows, named texts) and ``clean`` (kept seasons, numbers)."""
    fields = ["g", "rec", "yds", "td", "av"]
    df = parsed.withColumn("season_table", locate_table(mode, table_id))
    table = F.col("season_table")
    df = df.withColumns({"header": header_cells(table), "header_width": header_width(table)})
    idx = season_columns(F.col("header"), F.col("header_width"), named)
    df = df.withColumn("col_idx", F.struct(*[v.alias(k) for k, v in idx.items()]))
    df = df.withColumn(
        "season_rows",
        named_rows(section_rows(F.col("season_table"), "body"),
                   {f: F.col("col_idx")[f] for f in fields}),
    )
    return df.withColumn("clean", clean_rows(F.col("season_rows"), fields))


def column_present(field: str) -> Column:
    """Whether the located table has the column a field reads."""
    return F.col("col_idx")[field] >= 0


# -- meta box ------------------------------------------------------------------

def meta_text(sep: str) -> Column:
    """Text nodes of the first ``id=meta`` element joined by ``sep``; NULL without it."""
    return F.array_join("meta_nodes", sep)


def recognition_text() -> Column:
    """First comment containing 'Recognition', else the meta text, lower-cased."""
    return F.lower(F.coalesce(first_comment_containing("Recognition").text, meta_text(" ")))

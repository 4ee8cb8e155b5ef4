"""Declared schemas of the input tables and of the tokenizer's output.

Inputs are always read with these schemas (never inferred), so a job fails fast on a
changed layout instead of silently re-typing a column.
"""

from pyspark.sql import types as T

DRAFT_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("league", T.StringType()),
        T.StructField("draft_year", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

PLAYER_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# Enrichment state columns, all text as a CSV reader without type inference gives them.
ROSTER_DRAFT_COLUMNS = [
    ("player_id", T.StringType()),
    ("league", T.StringType()),
    ("year", T.IntegerType()),
    ("player", T.StringType()),
    ("college", T.StringType()),
    ("pick", T.IntegerType()),
    ("round", T.IntegerType()),
    ("team", T.StringType()),
]
COUNT_COLUMNS = [
    "career_av",
    "games_played",
    "receptions",
    "receiving_yards",
    "receiving_tds",
]
RATE_COLUMNS = ["rec_per_game", "yards_per_game", "td_per_game"]
HONOR_COUNT_COLUMNS = ["pro_bowls", "all_pros"]
FLAG_COLUMNS = ["opoy", "successful"]
TEXT_STATE_COLUMNS = ["note", "awards"]
STATE_COLUMNS = (
    COUNT_COLUMNS + RATE_COLUMNS + HONOR_COUNT_COLUMNS + FLAG_COLUMNS + TEXT_STATE_COLUMNS
)

ROSTER = T.StructType(
    [T.StructField(n, t) for n, t in ROSTER_DRAFT_COLUMNS]
    + [T.StructField(n, T.StringType()) for n in STATE_COLUMNS]
)

FANTASY_SEASONS = T.StructType(
    [
        T.StructField("player_id", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("fantasy_rank", T.IntegerType()),
        T.StructField("fantasy_points", T.DoubleType()),
    ]
)

TABLES = {
    "draft_pages": DRAFT_PAGES,
    "player_pages": PLAYER_PAGES,
    "roster": ROSTER,
    "fantasy_seasons": FANTASY_SEASONS,
}

CELL = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("data_stat", T.StringType()),
        T.StructField("colspan", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    ]
)
ROW = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("row_class", T.StringType()),
        T.StructField("cells", T.ArrayType(CELL)),
        # First column of each cell; NULL where every cell has one column.
        T.StructField("starts", T.ArrayType(T.LongType())),
    ]
)
TABLE = T.StructType(
    [
        T.StructField("table_idx", T.IntegerType()),
        T.StructField("table_id", T.StringType()),
        T.StructField("comment_idx", T.IntegerType()),
        T.StructField("tbody_rows", T.IntegerType()),
        T.StructField("rows", T.ArrayType(ROW)),
    ]
)
COMMENT = T.StructType(
    [T.StructField("comment_idx", T.IntegerType()), T.StructField("text", T.StringType())]
)
META_PARA = T.StructType(
    [
        T.StructField("p_idx", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
META_STRONG = T.StructType(
    [
        T.StructField("s_idx", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("last_child", T.StringType()),
        T.StructField("next_sibling", T.StringType()),
    ]
)
WRAPPER = T.StructType(
    [T.StructField("div_id", T.StringType()), T.StructField("comment_idx", T.IntegerType())]
)

# Columns the tokenizer adds to each page row.
PARSED_FIELDS = [
    T.StructField("comments", T.ArrayType(COMMENT)),
    T.StructField("tables", T.ArrayType(TABLE)),
    T.StructField("meta_found", T.BooleanType()),
    T.StructField("meta_nodes", T.ArrayType(T.StringType())),
    T.StructField("meta_paras", T.ArrayType(META_PARA)),
    T.StructField("meta_lines", T.ArrayType(T.StringType())),
    T.StructField("wrappers", T.ArrayType(WRAPPER)),
    T.StructField("year_ids", T.ArrayType(T.StringType())),
    T.StructField("meta_strongs", T.ArrayType(META_STRONG)),
    T.StructField("parse_error", T.StringType()),
]

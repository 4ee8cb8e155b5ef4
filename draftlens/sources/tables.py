"""Reading the input tables and locating shared storage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from draftlens import schemas


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared ``spark.checkpoint.dir``.

    Streaming checkpoints, state versions and lineage cuts all live there, so they
    survive the loss of any executor. When the setting is absent (a local session,
    as in tests) a private temporary folder is created and recorded in the session.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        base = tempfile.mkdtemp(prefix="draftlens-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    path = os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


# CSV header names of the enrichment files and the library's column for each.
CSV_HEADERS = {
    "Year": "year",
    "Player": "player",
    "Player_ID": "player_id",
    "College": "college",
    "Pick": "pick",
    "Round": "round",
    "Team": "team",
    "League": "league",
    "Career_AV": "career_av",
    "Games_Played": "games_played",
    "Receptions": "receptions",
    "Receiving_Yards": "receiving_yards",
    "Receiving_TDs": "receiving_tds",
    "Career_Yards": "receiving_yards",
    "Career_TDs": "receiving_tds",
    "Rec/Game": "rec_per_game",
    "Yards/Game": "yards_per_game",
    "TD/Game": "td_per_game",
    "Pro_Bowls": "pro_bowls",
    "All_Pros": "all_pros",
    "OPOY": "opoy",
    "Successful": "successful",
    "Note": "note",
    "Awards": "awards",
}


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed roster CSV read as text and bound by header name; absent columns are NULL.

    Column order differs between files, so nothing is bound by position.
    """
    from pyspark.sql import functions as F

    raw = spark.read.options(header=True, escape='"', multiLine=True).csv(path)
    renamed = raw.select(*[F.col(f"`{c}`").alias(CSV_HEADERS.get(c, c)) for c in raw.columns])
    present = set(renamed.columns)
    cols = []
    for field in schemas.ROSTER.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name)
                        if field.dataType != schemas.ROSTER["note"].dataType else F.col(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return renamed.select(*cols)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def read_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """``roster.parquet`` of the folder, or else its headed ``roster.csv``."""
    if not path_exists(spark, table_path(base_dir, "roster")) and path_exists(
        spark, os.path.join(base_dir, "roster.csv")
    ):
        return read_roster_csv(spark, os.path.join(base_dir, "roster.csv"))
    return read_table(spark, base_dir, "roster")


# The columns of an exported roster, in order.
EXPORT_HEADERS = [
    "Year", "Player", "Player_ID", "College", "Pick", "Round", "Team", "Career_AV", "Games_Played", "Note",
    "Pro_Bowls", "All_Pros", "OPOY", "Receptions", "Receiving_Yards", "Receiving_TDs", "Rec/Game", "Yards/Game",
    "TD/Game", "Successful", "League", "Awards",
]


def write_enriched_csv(enriched: DataFrame, path: str) -> None:
    """An enriched roster as headed CSV: flags as True and False, missing values as empty fields."""
    from pyspark.sql import functions as F

    def text(name):
        if enriched.schema[name].dataType.typeName() == "boolean":
            return F.initcap(F.col(name).cast("string"))
        return F.col(name)

    write_csv(enriched.select(*[text(CSV_HEADERS[h]).alias(h) for h in EXPORT_HEADERS]), path)


def read_enriched_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """An exported roster read back with ``schema``; empty fields and N/A are NULL."""
    from pyspark.sql import functions as F

    text = read_roster_csv(spark, path)
    return text.select(*[
        F.when(~F.col(f.name).cast("string").isin("", "N/A"), F.col(f.name)).try_cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def write_csv(df: DataFrame, path: str, missing_text: str | None = None) -> None:
    """Headed CSV, one folder of part files. Missing values are written empty, or as
    ``missing_text`` (for example 'N/A') in text columns when given."""
    if missing_text is not None:
        from pyspark.sql import functions as F
        from pyspark.sql import types as T

        df = df.select(*[
            F.coalesce(F.col(f.name), F.lit(missing_text)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ])
    df.write.mode("errorifexists").options(
        header=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)

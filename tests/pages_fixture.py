"""Builders of small, made-up player pages and crawl-log rows for tests.

Every page, id and number here is invented for the tests.
"""

from datetime import datetime

from pyspark.sql import Row

from draftlens import schemas

HEADER = (
    '<thead><tr class="over_header"><th colspan="7"></th><th colspan="5">Receiving</th>'
    '<th colspan="2">Rushing</th><th></th></tr>'
    "<tr><th>Season</th><th>Age</th><th>Tm</th><th>Pos</th><th>No.</th><th>G</th><th>GS</th>"
    "<th>Tgt</th><th>Rec</th><th>Yds</th><th>Y/R</th><th>TD</th><th>Yds</th><th>TD</th><th>AV</th></tr></thead>"
)


def season_row(season, g, rec, yds, td, av, cls=None):
    c = f' class="{cls}"' if cls else ""
    return (
        f'<tr{c}><th data-stat="year_id">{season}</th><td>24</td><td>ABC</td><td>WR</td><td>11</td>'
        f'<td data-stat="g">{g}</td><td>1</td><td>9</td><td data-stat="rec">{rec}</td>'
        f'<td data-stat="rec_yds">{yds}</td><td>1.0</td><td data-stat="rec_td">{td}</td>'
        f'<td>0</td><td>0</td><td data-stat="av">{av}</td></tr>'
    )


def season_table(rows, footer="", table_id="receiving_and_rushing"):
    foot = f"<tfoot>{footer}</tfoot>" if footer else ""
    return f'<table id="{table_id}">{HEADER}<tbody>{"".join(rows)}</tbody>{foot}</table>'


def page(body, meta='<div id="meta"><p><strong>Position</strong>: WR</p></div>'):
    return f"<!DOCTYPE html><html><head><title>x</title></head><body>{meta}{body}</body></html>"


def log_rows(spark, rows):
    """rows: dicts with player_id, fetch_id and optional status, html, error, run_id, attempt, minute."""
    out = []
    for r in rows:
        out.append(
            Row(
                fetch_id=r["fetch_id"],
                run_id=r.get("run_id", 1),
                player_id=r["player_id"],
                url=f"https://stats.example.test/players/{r['player_id'][0]}/{r['player_id']}.htm",
                attempt=r.get("attempt", 1),
                fetched_at=datetime(2026, 7, 1, 12, r.get("minute", 0)),
                status=r.get("status", 200),
                html=r.get("html"),
                error=r.get("error"),
            )
        )
    return spark.createDataFrame(out, schemas.PLAYER_PAGES)


def roster_rows(spark, rows):
    cols = [f.name for f in schemas.ROSTER.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.ROSTER)

"""Jobs compared with plain-Python versions of the same rules over the sf0.01 tables."""

import html as htmllib
import os
import re

import pandas as pd
import pytest

from draftlens.functions.html_tokenizer import tokenize_page
from draftlens.plans import jobs


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def latest_good(base):
    pp = pd.read_parquet(os.path.join(base, "player_pages.parquet")).drop_duplicates("fetch_id")
    latest = pp.sort_values(["fetched_at", "fetch_id"]).groupby("player_id").tail(1)
    return latest[latest.status == 200]


def test_tokenizer_agrees_with_regex_on_comments_and_tables(base):
    for html in latest_good(base).html.dropna():
        r = tokenize_page(html)
        visible = re.sub(r"(?is)<(script|style)\b.*?</\1\s*>", "", html)
        comments = re.findall(r"(?s)<!--(.*?)(?:-->|\Z)", visible)
        assert [c.strip() for c in comments] == [c["text"] for c in r["comments"]]
        outside = re.sub(r"(?s)<!--.*?(?:-->|\Z)", "", visible)
        n = sum(len(re.findall(r"(?is)<table\b.*?</table>", part)) for part in [outside] + comments)
        assert n == len(r["tables"])


def expand(cells):
    out = []
    for c in cells:
        out += [c["text"]] * c["colspan"]
    return out


def number(text):
    if text is None:
        return None
    text = text.replace(",", "")
    return int(float(text)) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", text) else None


def test_career_totals_match_a_loop(spark, base):
    expected = {}
    for pid, html in zip(*[latest_good(base)[c] for c in ["player_id", "html"]]):
        tables = [t for t in tokenize_page(html)["tables"]
                  if t["comment_idx"] is None and t["table_id"] == "receiving_and_rushing"]
        if not tables:
            continue
        heads = [r for r in tables[0]["rows"] if r["section"] == "head"]
        names = expand(heads[-1]["cells"]) if heads else []
        idx = {"av": names.index("AV") if "AV" in names else -1, "g": names.index("G") if "G" in names else -1,
               "rec": names.index("Rec") if "Rec" in names else -1,
               "yds": 9 if len(names) > 9 else -1, "td": 11 if len(names) > 11 else -1}
        seen, sums = set(), {k: 0 for k in idx}
        for row in [r for r in tables[0]["rows"] if r["section"] == "body"]:
            cells = expand(row["cells"])
            season = cells[0] if cells else None
            if season is None or not re.fullmatch(r"[0-9]{4}", season) or season in seen:
                continue
            seen.add(season)
            for k, i in idx.items():
                sums[k] += (number(cells[i]) if 0 <= i < len(cells) else None) or 0
        expected[pid] = tuple(sums[k] if idx[k] >= 0 else None for k in ["av", "g", "rec", "yds", "td"])
    got = {r[0]: tuple(r[1:]) for r in jobs.career_totals(spark, base).collect()}
    assert got == expected


def test_draft_table_matches_regex_extraction(spark, base):
    dp = pd.read_parquet(os.path.join(base, "draft_pages.parquet")).drop_duplicates("page_id")
    dp = dp[(dp.status == 200) & dp.draft_year.between(2013, 2022)]
    chosen = dp.sort_values(["fetched_at", "page_id"]).groupby(["league", "draft_year"]).tail(1)
    expected = []
    for league, year, html in zip(chosen.league, chosen.draft_year, chosen.html):
        m = re.search(r'(?is)<table[^>]*id="drafts"[^>]*>.*?</table>', html)
        if not m:
            continue
        body = re.search(r"(?is)<tbody>(.*?)</tbody>", m.group(0)).group(1)
        for attrs, inner in re.findall(r"(?is)<tr([^>]*)>(.*?)</tr>", body):
            if 'class="thead"' in attrs:
                continue
            cells = {}
            for _, cattrs, text in re.findall(r"(?is)<(td|th)([^>]*)>(.*?)</\1>", inner):
                stat = re.search(r'data-stat="([^"]*)"', cattrs)
                if stat and stat.group(1) not in cells:
                    cells[stat.group(1)] = (htmllib.unescape(re.sub(r"<[^>]*>", "", text)).strip(), cattrs)
            if cells.get("pos", (None,))[0] != "WR":
                continue
            pid = re.search(r'data-append-csv="([^"]*)"', cells.get("player", ("", ""))[1])

            def integer(k):
                v = cells.get(k, (None,))[0]
                return int(v) if v is not None and re.fullmatch(r"\d+", v) else None

            expected.append((league, int(year), cells.get("player", ("",))[0], pid.group(1) if pid else "",
                             cells.get("college_id", ("",))[0], integer("draft_pick"), integer("draft_round"),
                             cells.get("team", ("",))[0]))
    got = [tuple(r) for r in jobs.build_draft_table(spark, base).collect()]
    assert sorted(got) == sorted(expected)

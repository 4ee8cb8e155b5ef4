"""DuckDB statements of what some jobs return, used to test them over the same tables.

Only jobs whose result plain SQL states without restating the page tokenizer have an
entry; the SQL reads the tables as views named after them.
"""

# A decimal number in roster text: optional sign, digits, optional fraction.
_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _count(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, {_DECIMAL}) THEN trunc(CAST({t} AS DOUBLE))::BIGINT END"


FETCH_OUTCOMES = """
SELECT fetch_id, any_value(run_id) AS run_id, any_value(player_id) AS player_id,
       any_value(attempt) AS attempt, any_value(fetched_at) AS fetched_at, any_value(status) AS status,
       CASE WHEN any_value(status) IS NULL THEN 'error' WHEN any_value(status) = 429 THEN 'rate_limited'
            WHEN any_value(status) >= 400 THEN 'failed' ELSE 'usable' END AS outcome,
       any_value(html IS NOT NULL AND length(html) > 0) AS has_body
FROM player_pages GROUP BY fetch_id
"""

LATEST_PLAYER_PAGES = """
WITH d AS (SELECT DISTINCT * FROM player_pages),
r AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
             count(*) OVER (PARTITION BY player_id) AS fetches FROM d)
SELECT player_id, fetch_id, run_id, attempt, fetched_at, status, html, error, fetches FROM r WHERE rn = 1
"""

PLAYER_URLS = """
SELECT player_id, 'https://stats.example.test/players/' || substr(player_id, 1, 1) || '/' || player_id || '.htm' AS url,
       count(*) AS roster_rows
FROM roster WHERE player_id <> '' GROUP BY player_id
"""

AWARDS_COUNTS = """
SELECT player_id, awards,
       coalesce((length(awards) - length(replace(awards, 'PB', ''))) // 2, 0) AS pro_bowls,
       coalesce((length(awards) - length(replace(awards, 'AP-1', ''))) // 4
                + (length(awards) - length(replace(awards, 'AP-2', ''))) // 4, 0) AS all_pros,
       coalesce(contains(awards, 'OPoY'), false) AS opoy
FROM roster
"""

FANTASY_SEASON_COUNTS = """
WITH s AS (SELECT player_id, season, bool_or(coalesce(fantasy_rank <= 30, false)) AS top,
                  bool_or(coalesce(fantasy_points >= 180, false)) AS pts
           FROM fantasy_seasons GROUP BY player_id, season)
SELECT player_id, count(*) AS seasons, count(*) FILTER (WHERE top) AS top30_seasons,
       count(*) FILTER (WHERE pts) AS pts180_seasons
FROM s GROUP BY player_id
"""

TYPED_ROSTER = f"""
SELECT player_id, league, year, player, college, pick, round, team,
       {_count('career_av')} AS career_av, {_count('games_played')} AS games_played,
       {_count('receptions')} AS receptions, {_count('receiving_yards')} AS receiving_yards,
       {_count('receiving_tds')} AS receiving_tds,
       CASE WHEN regexp_full_match(trim(rec_per_game), {_DECIMAL}) THEN CAST(trim(rec_per_game) AS DOUBLE) END AS rec_per_game,
       CASE WHEN regexp_full_match(trim(yards_per_game), {_DECIMAL}) THEN CAST(trim(yards_per_game) AS DOUBLE) END AS yards_per_game,
       CASE WHEN regexp_full_match(trim(td_per_game), {_DECIMAL}) THEN CAST(trim(td_per_game) AS DOUBLE) END AS td_per_game,
       {_count('pro_bowls')} AS pro_bowls, {_count('all_pros')} AS all_pros,
       CASE trim(opoy) WHEN 'True' THEN true WHEN 'False' THEN false END AS opoy,
       CASE trim(successful) WHEN 'True' THEN true WHEN 'False' THEN false END AS successful,
       CASE WHEN note IN ('', 'N/A') THEN NULL ELSE note END AS note,
       CASE WHEN awards IN ('', 'N/A') THEN NULL ELSE awards END AS awards
FROM roster
"""

DRAFT_YEAR_URLS = """
WITH l AS (SELECT DISTINCT league FROM draft_pages),
g AS (SELECT league, y AS year FROM l, range(2013, 2023) t(y)),
s AS (SELECT league, draft_year, count(DISTINCT page_id) AS fetches, bool_or(coalesce(status = 200, false)) AS have
      FROM draft_pages GROUP BY league, draft_year)
SELECT g.league, CAST(g.year AS INTEGER) AS year,
       'https://stats.example.test/' || g.league || '/years/' || g.year || '/draft.htm' AS url,
       coalesce(s.fetches, 0) AS fetches, coalesce(s.have, false) AS have_page
FROM g LEFT JOIN s ON s.league = g.league AND s.draft_year = g.year
"""

_MISSING = "('', 'N/A', 'NA', 'NaN', 'nan', 'null', 'NULL', 'None')"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


PENDING_PLAYERS = f"""
SELECT player_id, league, year, player, note,
       CASE WHEN player_id <> '' THEN 'https://stats.example.test/players/' || substr(player_id, 1, 1) || '/'
            || player_id || '.htm' END AS url
FROM roster WHERE career_av IS NULL OR {_strip('career_av')} IN {_MISSING}
"""

# A decimal or exponent number; anything else (NaN, inf, junk) reads as NULL.
_FLOAT = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _float(col: str) -> str:
    t = _strip(col)
    return f"CASE WHEN regexp_full_match({t}, {_FLOAT}) THEN CAST({t} AS DOUBLE) END"


SCORE_PERFORMANCE = f"""
WITH r AS (
  SELECT player_id, league, year, player, {_float('rec_per_game')} AS rec_per_game,
         {_float('yards_per_game')} AS yards_per_game, {_float('td_per_game')} AS td_per_game,
         {_float('career_av')} AS career_av, {_float('pro_bowls')} AS pro_bowls, {_float('all_pros')} AS all_pros
  FROM roster),
s AS (
  SELECT *, coalesce(rec_per_game / 10.0, 0.0) AS scaled_rec_pg, coalesce(yards_per_game / 100.0, 0.0) AS scaled_yds_pg,
         coalesce(td_per_game / 1.0, 0.0) AS scaled_td_pg, coalesce(career_av / 120.0, 0.0) AS scaled_av,
         coalesce(pro_bowls / 5.0, 0.0) AS scaled_pb, coalesce(all_pros / 3.0, 0.0) AS scaled_ap
  FROM r)
SELECT *, 1e2 * (2e-1 * scaled_rec_pg + 3e-1 * scaled_yds_pg + 2e-1 * scaled_td_pg + 1.5e-1 * scaled_av
                 + 1e-1 * scaled_pb + 5e-2 * scaled_ap) AS performance_score
FROM s
"""

RESOLVE_FETCH_ATTEMPTS = """
WITH d AS (SELECT DISTINCT fetch_id, run_id, player_id, attempt, fetched_at, status FROM player_pages),
o AS (SELECT *, row_number() OVER (PARTITION BY run_id, player_id ORDER BY attempt, fetched_at, fetch_id) AS pos,
             count(*) OVER (PARTITION BY run_id, player_id) AS attempts FROM d),
c AS (SELECT run_id, player_id, any_value(attempts) AS attempts,
             arg_min(fetch_id, pos) FILTER (WHERE pos <= 3 AND status IS NOT NULL AND status <> 429) AS chosen_fetch_id,
             arg_min(attempt, pos) FILTER (WHERE pos <= 3 AND status IS NOT NULL AND status <> 429) AS chosen_attempt,
             arg_min(status, pos) FILTER (WHERE pos <= 3 AND status IS NOT NULL AND status <> 429) AS status
      FROM o GROUP BY run_id, player_id)
SELECT run_id, player_id, attempts, chosen_fetch_id, chosen_attempt, status,
       CASE WHEN chosen_fetch_id IS NULL THEN 'Max retries failed' END AS note
FROM c
"""

CRAWL_HEALTH_BY_RUN = """
WITH d AS (SELECT fetch_id, any_value(run_id) AS run_id, any_value(player_id) AS player_id,
                  any_value(attempt) AS attempt, any_value(fetched_at) AS fetched_at, any_value(status) AS status,
                  any_value(html) AS html
           FROM player_pages GROUP BY fetch_id),
p AS (SELECT run_id, player_id, count(*) AS n FROM d GROUP BY run_id, player_id),
t AS (SELECT run_id, arg_min(player_id, (-n, player_id)) AS top_player, max(n) AS top_player_fetches
      FROM p GROUP BY run_id)
SELECT d.run_id, count(*) AS fetches, count(DISTINCT player_id) AS players,
       count(*) FILTER (WHERE status = 200) AS ok, count(*) FILTER (WHERE status = 429) AS rate_limited,
       count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN (200, 429)) AS failed,
       count(*) FILTER (WHERE status IS NULL) AS errors,
       count(*) FILTER (WHERE status = 200 AND (html IS NULL OR NOT contains(lower(html), '</html>'))) AS truncated,
       max(attempt) AS max_attempt, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       any_value(t.top_player) AS top_player, any_value(t.top_player_fetches) AS top_player_fetches
FROM d JOIN t USING (run_id) GROUP BY d.run_id
"""

PAGE_QUARANTINE = """
WITH p AS (SELECT DISTINCT 'player_pages' AS source, fetch_id, player_id AS page_key, html FROM player_pages
           WHERE status = 200),
q AS (SELECT DISTINCT 'draft_pages' AS source, page_id AS fetch_id, league || '/' || draft_year AS page_key, html
      FROM draft_pages WHERE status = 200),
a AS (SELECT * FROM p UNION ALL SELECT * FROM q)
SELECT source, fetch_id, page_key,
       CASE WHEN html IS NULL OR length(html) = 0 THEN 'missing_body'
            WHEN NOT contains(lower(html), '</html>') THEN 'truncated' END AS reason
FROM a WHERE html IS NULL OR length(html) = 0 OR NOT contains(lower(html), '</html>')
"""

ROSTER_VALIDATION = f"""
WITH r AS (SELECT *, row_number() OVER () AS rid FROM roster),
n AS (SELECT player_id, count(*) AS k FROM roster WHERE {_strip('player_id')} <> '' GROUP BY player_id),
bad AS (
  SELECT rid, bool_or(NOT (v IS NULL OR {_strip('v')} IN {_MISSING}
                          OR regexp_full_match({_strip('v')}, {_DECIMAL}))) AS b
  FROM (SELECT rid, unnest([career_av, games_played, receptions, receiving_yards, receiving_tds, rec_per_game,
                             yards_per_game, td_per_game, pro_bowls, all_pros]) AS v FROM r)
  GROUP BY rid),
reasons AS (
  SELECT r.player_id, 'empty_id' AS reason FROM r WHERE {_strip('r.player_id')} = ''
  UNION ALL SELECT r.player_id, 'repeated_id' FROM r JOIN n USING (player_id) WHERE n.k > 1
  UNION ALL SELECT r.player_id, 'bad_number' FROM r JOIN bad USING (rid) WHERE bad.b)
SELECT player_id, reason, count(*) AS rows FROM reasons GROUP BY player_id, reason
"""

BY_JOB = {
    "fetch_outcomes": FETCH_OUTCOMES,
    "latest_player_pages": LATEST_PLAYER_PAGES,
    "player_urls": PLAYER_URLS,
    "awards_counts": AWARDS_COUNTS,
    "fantasy_season_counts": FANTASY_SEASON_COUNTS,
    "typed_roster": TYPED_ROSTER,
    "draft_year_urls": DRAFT_YEAR_URLS,
    "pending_players": PENDING_PLAYERS,
    "score_performance": SCORE_PERFORMANCE,
    "resolve_fetch_attempts": RESOLVE_FETCH_ATTEMPTS,
    "crawl_health_by_run": CRAWL_HEALTH_BY_RUN,
    "page_quarantine": PAGE_QUARANTINE,
    "roster_validation": ROSTER_VALIDATION,
}

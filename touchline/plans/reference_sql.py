"""SQL statements that state, independently of the Spark plans, what some
queries return. They run on any SQL engine with DuckDB's dialect over the
tables ``match_lines``, ``feed_files``, ``football``, ``market_odds`` and ``divisions``;
the tests compare each query's result with its statement.
"""

from __future__ import annotations

from touchline.plans.history import RESULTS_HISTORY_SQL
from touchline.plans.prices import MARKET_CALIBRATION_SQL, ODDS_DRIFT_SQL, OUTLIER_ODDS_BACKTEST_SQL

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_NAME = r"upper(regexp_replace(nullif(" + _TRIM + r", ''), '\s+', ' ', 'g'))"
_DATE_RE = r"'^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$'"
_YY = f"CAST(regexp_extract(dt, {_DATE_RE}, 3) AS INT)"
_DATE = (f"CASE WHEN regexp_matches(dt, {_DATE_RE}) THEN try(make_date("
         f"CASE WHEN length(regexp_extract(dt, {_DATE_RE}, 3)) = 4 THEN {_YY} "
         f"WHEN {_YY} >= 69 THEN 1900 + {_YY} ELSE 2000 + {_YY} END, "
         f"CAST(regexp_extract(dt, {_DATE_RE}, 2) AS INT), "
         f"CAST(regexp_extract(dt, {_DATE_RE}, 1) AS INT))) END")

# Current file of each (feed, season, div), its lines, and their typed keys.
CURRENT_LINES_CTE = f"""
cur AS (
  SELECT file_id FROM (
    SELECT file_id, row_number() OVER (PARTITION BY feed, season, div
                                       ORDER BY version DESC, landed_at DESC, file_id DESC) AS rn
    FROM feed_files) WHERE rn = 1
),
tl AS (
  SELECT l.*, f.season, f.feed, f.version, f.landed_at, list_contains(f.header, 'Time') AS has_time
  FROM match_lines l JOIN feed_files f USING (file_id) JOIN cur USING (file_id)
),
typed AS (
  SELECT tl.*, {_TRIM.format(c='date_text')} AS dt,
         upper(nullif({_TRIM.format(c='div')}, '')) AS division,
         {_NAME.format(c='home_team')} AS home_n,
         {_NAME.format(c='away_team')} AS away_n
  FROM tl
),
parsed AS (SELECT *, {_DATE} AS match_date FROM typed)
"""

CLEAN_MATCHES_CTE = CURRENT_LINES_CTE + """,
valid AS (
  SELECT * FROM parsed
  WHERE season <> '1920' AND division IS NOT NULL AND match_date IS NOT NULL
    AND home_n IS NOT NULL AND away_n IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY season, division, match_date, home_n, away_n
                               ORDER BY line_no, file_id) AS rn
  FROM valid
),
clean AS (
  SELECT season, division, match_date, home_n AS home_team, away_n AS away_team,
         fthg AS home_goals, ftag AS away_goals, hthg AS ht_home_goals, htag AS ht_away_goals,
         ftr AS result, home_shots, away_shots,
         coalesce(bbmx_over, max_over) AS max_over_odds,
         coalesce(bbmx_under, max_under) AS max_under_odds,
         coalesce(bbav_over, avg_over) AS avg_over_odds,
         replace(home_n || 'v' || away_n, ' ', '_') AS matchup
  FROM ranked WHERE rn = 1
)
"""

LATEST_FILE_VERSIONS_SQL = """
SELECT feed, season, div, file_id, version, landed_at, files FROM (
  SELECT *, row_number() OVER (PARTITION BY feed, season, div
                               ORDER BY version DESC, landed_at DESC, file_id DESC) AS rn,
         count(*) OVER (PARTITION BY feed, season, div) AS files
  FROM feed_files) WHERE rn = 1
"""

RESTATEMENT_LAG_SQL = """
WITH first AS (
  SELECT season, div, version AS first_version, landed_at AS first_landed FROM (
    SELECT *, row_number() OVER (PARTITION BY season, div ORDER BY version, landed_at) AS rn
    FROM feed_files) WHERE rn = 1
)
SELECT f.file_id, f.season, f.div, f.version, x.first_landed, f.landed_at,
       CAST(floor(epoch(f.landed_at - x.first_landed) / 86400) AS INT) AS lag_days
FROM feed_files f JOIN first x USING (season, div)
WHERE f.version > x.first_version
"""

PARSE_MATCH_DATES_SQL = f"""
WITH d AS (SELECT DISTINCT file_id, line_no, date_text FROM match_lines),
t AS (SELECT *, {_TRIM.format(c='date_text')} AS dt FROM d)
SELECT file_id, line_no, date_text, {_DATE} AS match_date FROM t
"""

CLEAN_MATCHES_SQL = "WITH " + CLEAN_MATCHES_CTE + " SELECT * FROM clean"


def _venue_sql(team: str, gf: str, ga: str, loss: int) -> str:
    return f"""
  SELECT season, division, {team} AS team, count(*) AS matches,
         count(*) FILTER (WHERE {gf} IS NULL OR {ga} IS NULL) AS unknown,
         sum(CASE WHEN {gf} > {ga} THEN 3 WHEN {gf} = {ga} THEN 1 WHEN {gf} < {ga} THEN {loss} END)
           AS points,
         sum({gf}) AS goals_for, sum({ga}) AS goals_against
  FROM clean GROUP BY season, division, {team}"""


def _venue_table_sql(team: str, gf: str, ga: str) -> str:
    ranks = ", ".join(
        f"CAST(CASE WHEN {c} IS NOT NULL THEN rank() OVER (PARTITION BY season, division "
        f"ORDER BY {c} DESC NULLS LAST) END AS INT) AS {name}"
        for c, name in (("points", "points_rank"), ("goals_for", "goals_rank"),
                        ("goals_against", "goals_against_rank")))
    return ("WITH " + CLEAN_MATCHES_CTE + ", side AS (" + _venue_sql(team, gf, ga, 0) + """),
t AS (
  SELECT season, division, team, matches,
         CAST(CASE WHEN unknown = 0 THEN points END AS BIGINT) AS points,
         CAST(CASE WHEN unknown = 0 THEN goals_for END AS BIGINT) AS goals_for,
         CAST(CASE WHEN unknown = 0 THEN goals_against END AS BIGINT) AS goals_against
  FROM side)
SELECT season, division, team, matches, points, goals_for, goals_against, """ + ranks + " FROM t")


HOME_TABLE_SQL = _venue_table_sql("home_team", "home_goals", "away_goals")
AWAY_TABLE_SQL = _venue_table_sql("away_team", "away_goals", "home_goals")


def _league_cte(away_loss_points: int) -> str:
    return CLEAN_MATCHES_CTE + ", home AS (" + _venue_sql("home_team", "home_goals", "away_goals", 0) \
        + "), away AS (" + _venue_sql("away_team", "away_goals", "home_goals", away_loss_points) + """),
lt AS (
  SELECT h.season, h.division, h.team,
         CAST(h.matches + a.matches AS BIGINT) AS played,
         CAST(CASE WHEN h.unknown + a.unknown = 0 THEN h.goals_for + a.goals_for END AS BIGINT) AS goals_for,
         CAST(CASE WHEN h.unknown + a.unknown = 0 THEN h.goals_against + a.goals_against END AS BIGINT)
           AS goals_against,
         CAST(CASE WHEN h.unknown + a.unknown = 0 THEN h.points + a.points END AS BIGINT) AS points
  FROM home h LEFT JOIN away a USING (season, division, team)
),
ranked_lt AS (
  SELECT lt.*, goals_for - goals_against AS goal_diff,
         CAST(CASE WHEN points IS NOT NULL THEN rank() OVER (PARTITION BY season, division
              ORDER BY points DESC NULLS LAST) END AS INT) AS final_position,
         d.tier
  FROM lt LEFT JOIN divisions d ON d.div = lt.division
),
prev AS (
  SELECT a.season, a.division, a.team, b.season AS prev_season, b.division AS prev_division,
         b.final_position AS prev_position, b.tier AS prev_tier,
         row_number() OVER (PARTITION BY a.season, a.division, a.team
                            ORDER BY b.season DESC, b.division DESC) AS rn
  FROM ranked_lt a JOIN ranked_lt b ON a.team = b.team AND b.season < a.season
),
league AS (
  SELECT r.season, r.division, r.team, r.played, r.goals_for, r.goals_against, r.goal_diff,
         r.points, r.final_position, p.prev_division, p.prev_position,
         CASE WHEN r.season = (SELECT min(season) FROM clean) THEN NULL
              WHEN p.prev_season IS NULL THEN 'Up'
              WHEN p.prev_tier > r.tier THEN 'Up'
              WHEN p.prev_tier < r.tier THEN 'Down'
              ELSE 'None' END AS div_change,
         p.prev_season, p.prev_tier, r.tier
  FROM ranked_lt r LEFT JOIN (SELECT * FROM prev WHERE rn = 1) p USING (season, division, team)
)
"""


_LEAGUE_SELECT = """SELECT season, division, team, played, goals_for, goals_against, goal_diff,
       points, final_position, prev_division, prev_position, div_change FROM league"""
LEAGUE_TABLE_SQL = "WITH " + _league_cte(0) + _LEAGUE_SELECT
LEAGUE_TABLE_AWAY_LOSS_POINT_SQL = "WITH " + _league_cte(1) + _LEAGUE_SELECT

DIVISION_MOVES_SQL = "WITH " + _league_cte(0) + """
SELECT team, season, division, prev_season, prev_division, prev_position,
       CAST(CAST(substr(season, 1, 2) AS INT) - CAST(substr(prev_season, 1, 2) AS INT) - 1 AS INT)
         AS gap,
       CASE WHEN prev_tier > tier THEN 'Up' WHEN prev_tier < tier THEN 'Down' ELSE 'None' END AS move
FROM league WHERE prev_season IS NOT NULL
"""

GOAL_OUTCOMES_SQL = "WITH " + CLEAN_MATCHES_CTE + """
SELECT season, division, match_date, home_team, away_team,
       CAST(home_goals + away_goals AS INT) AS total_goals,
       CAST(home_goals - away_goals AS INT) AS home_margin,
""" + ",\n".join(f"       CAST(home_goals + away_goals > {k}.5 AS INT) AS ga_{k}" for k in range(9)) + """,
       CASE WHEN home_goals + away_goals BETWEEN 0 AND 2 THEN 'lt2.5'
            WHEN home_goals + away_goals BETWEEN 3 AND 5 THEN 'gt2.5 to lt5.5'
            WHEN home_goals + away_goals BETWEEN 6 AND 50 THEN 'gt5.5' END AS goal_band,
       CAST(month(match_date) AS INT) AS month
FROM clean
"""

OVER_UNDER_RETURNS_SQL = "WITH " + CLEAN_MATCHES_CTE + """,
s AS (SELECT *, home_goals + away_goals AS tg,
             CASE WHEN home_goals + away_goals > 2.5 THEN max_over_odds
                  WHEN home_goals + away_goals < 2.5 THEN 0.0 END AS o_ret,
             CASE WHEN home_goals + away_goals < 2.5 THEN max_under_odds
                  WHEN home_goals + away_goals > 2.5 THEN 0.0 END AS u_ret
      FROM clean)
SELECT season, division, match_date, home_team, away_team, 1.0 AS stake,
       o_ret AS over_return, o_ret - 1.0 AS over_profit, u_ret AS under_return, u_ret - 1.0 AS under_profit
FROM s
"""

IMPLIED_PROBABILITIES_SQL = "WITH " + CLEAN_MATCHES_CTE + """,
p AS (SELECT *, CAST(round_even(CAST(1 AS DECIMAL(20,6)) /
                     nullif(CAST(avg_over_odds AS DECIMAL(20,6)), 0), 2) AS DOUBLE) AS implied_prob
      FROM clean)
SELECT season, division, match_date, home_team, away_team, implied_prob,
       CASE WHEN implied_prob > 0.5 THEN 'Y' WHEN implied_prob <= 0.5 THEN 'N' END AS market_pick
FROM p
"""

MEETING_INDEX_SQL = "WITH " + CLEAN_MATCHES_CTE + """
SELECT season, division, match_date, home_team, away_team,
       count(*) OVER (PARTITION BY home_team, away_team) AS meetings,
       CAST(row_number() OVER (PARTITION BY home_team, away_team
                               ORDER BY match_date, season, division) AS INT) AS idx
FROM clean
"""

DROP_FIRST_SEASON_SQL = "WITH " + CLEAN_MATCHES_CTE + """
SELECT season, division, match_date, home_team, away_team FROM clean
WHERE season <> (SELECT min(season) FROM clean)
"""

SEASON_FORM_TABLE_SQL = "WITH " + CLEAN_MATCHES_CTE + """,
sides AS (
  SELECT *, home_team AS team, home_goals AS gf, away_goals AS ga FROM clean
  UNION ALL SELECT *, away_team, away_goals, home_goals FROM clean),
scored AS (
  SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 WHEN gf < ga THEN 0 END AS pts,
         row_number() OVER (PARTITION BY season, division, team
                            ORDER BY match_date, home_team, away_team) AS round
  FROM sides),
totals AS (
  SELECT s.season, s.division, s.team, CAST(s.round AS INT) AS round, s.match_date,
         CAST(count(*) FILTER (WHERE e.round > s.round - 6) AS INT) AS form_matches,
         CASE WHEN bool_and(e.pts IS NOT NULL OR e.round <= s.round - 6)
              THEN sum(e.pts) FILTER (WHERE e.round > s.round - 6) END AS form_points,
         CASE WHEN bool_and(e.pts IS NOT NULL OR e.round <= s.round - 6)
              THEN sum(e.gf) FILTER (WHERE e.round > s.round - 6) END AS form_goals_for,
         CASE WHEN bool_and(e.pts IS NOT NULL OR e.round <= s.round - 6)
              THEN sum(e.ga) FILTER (WHERE e.round > s.round - 6) END AS form_goals_against,
         CASE WHEN bool_and(e.pts IS NOT NULL) THEN sum(e.pts) END AS points
  FROM scored s JOIN scored e
    ON e.season = s.season AND e.division = s.division AND e.team = s.team AND e.round <= s.round
  GROUP BY s.season, s.division, s.team, s.round, s.match_date)
SELECT *, CAST(CASE WHEN points IS NOT NULL THEN rank() OVER (
         PARTITION BY season, division, round ORDER BY points DESC NULLS LAST) END AS INT) AS position
FROM totals
"""

SEASON_FILE_COVERAGE_SQL = """
WITH expected AS (
  SELECT format('{:02d}{:02d}', y, y + 1) AS season, div FROM range(10, 20) r(y), divisions),
held AS (
  SELECT f.season, f.div, count(DISTINCT (l.file_id, l.line_no)) AS lines
  FROM (""" + LATEST_FILE_VERSIONS_SQL + r""") f JOIN match_lines l USING (file_id)
  WHERE regexp_matches(l.home_team, '\S') GROUP BY f.season, f.div)
SELECT 'Sn' || e.season AS season_label, e.div AS division, count(DISTINCT f.feed) AS feeds,
       count(f.file_id) AS files, max(f.landed_at) AS last_landed_at,
       coalesce(any_value(h.lines), 0) AS lines, coalesce(any_value(h.lines), 0) > 0 AS landed
FROM expected e LEFT JOIN feed_files f USING (season, div) LEFT JOIN held h USING (season, div)
GROUP BY e.season, e.div
"""

COUNT_ROWS_AND_PAIRS_SQL = "WITH " + CLEAN_MATCHES_CTE + """,
sides AS (SELECT season, division, home_team AS team FROM clean
          UNION ALL SELECT season, division, away_team FROM clean),
per AS (SELECT season, division, count(*) AS matches,
               count(DISTINCT (home_team, away_team)) AS pairs FROM clean GROUP BY season, division),
teams AS (SELECT season, division, count(DISTINCT team) AS teams FROM sides GROUP BY season, division)
SELECT season, division, matches, pairs, teams FROM per JOIN teams USING (season, division)
UNION ALL
SELECT 'ALL', 'ALL', (SELECT count(*) FROM clean),
       (SELECT count(DISTINCT (home_team, away_team)) FROM clean),
       (SELECT count(DISTINCT team) FROM sides)
"""

LATEST_MATCHES_SQL = "WITH " + CLEAN_MATCHES_CTE + """
SELECT division, rank, season, match_date, home_team, away_team, home_goals, away_goals FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY division ORDER BY match_date DESC, season DESC,
                                    home_team, away_team) AS INT) AS rank
  FROM clean) WHERE rank <= 6
"""

_SIDE_WINDOWS = """
WINDOW wh AS (PARTITION BY home_team ORDER BY match_date, away_team, season, division),
       wa AS (PARTITION BY away_team ORDER BY match_date, home_team, season, division)"""
_BASE = "WITH " + CLEAN_MATCHES_CTE + """,
base AS (SELECT * FROM clean WHERE season <> (SELECT min(season) FROM clean))
"""

SHOT_LAGS_SQL = _BASE + "SELECT season, division, match_date, home_team, away_team, " + ", ".join(
    f"lag(home_shots, {k}) OVER wh AS hs_l{k}, lag(away_shots, {k}) OVER wh AS hsa_l{k}, "
    f"lag(away_shots, {k}) OVER wa AS as_l{k}, lag(home_shots, {k}) OVER wa AS asa_l{k}"
    for k in range(1, 7)) + " FROM base" + _SIDE_WINDOWS


def _form_sql(lo: int, hi: int, suffix: str) -> str:
    frame = f"ROWS BETWEEN {lo} PRECEDING AND {'CURRENT ROW' if hi == 0 else str(hi) + ' PRECEDING'}"
    home = [("hg", "home_goals"), ("hga", "away_goals"), ("hs", "home_shots"), ("hsa", "away_shots")]
    away = [("ag", "away_goals"), ("aga", "home_goals"), ("as", "away_shots"), ("asa", "home_shots")]
    cols = [f"avg(CAST({c} AS DOUBLE)) OVER (wh {frame}) AS {n}{suffix}" for n, c in home]
    cols += [f"avg(CAST({c} AS DOUBLE)) OVER (wa {frame}) AS {n}{suffix}" for n, c in away]
    return (_BASE + "SELECT season, division, match_date, home_team, away_team, " + ", ".join(cols)
            + " FROM base" + _SIDE_WINDOWS)


ROLLING_FORM_SQL = _form_sql(5, 0, "_ravg")
PRIOR_FORM_SQL = _form_sql(6, 1, "_ravg_l1")

H2H_SIGNALS_SQL = _BASE + """,
m AS (SELECT home_team, away_team, match_date, season, division, home_goals + away_goals AS tg,
             row_number() OVER w AS pos, count(*) OVER (PARTITION BY home_team, away_team) AS n,
             lead(match_date) OVER w AS next_date, lead(season) OVER w AS next_season
      FROM base WINDOW w AS (PARTITION BY home_team, away_team ORDER BY match_date, season, division)),
walk AS (SELECT *, coalesce(tg >= 4, false) AS hit FROM m WHERE pos < n),
cum AS (SELECT *, sum(CAST(hit AS INT)) OVER (PARTITION BY home_team, away_team ORDER BY pos) AS hits
        FROM walk),
cand AS (SELECT * FROM cum WHERE hit AND hits % 3 = 0),
gaps AS (SELECT *, pos - coalesce(lag(pos) OVER (PARTITION BY home_team, away_team ORDER BY pos), 0)
                AS gap FROM cand),
mx AS (SELECT *, max(gap) OVER (PARTITION BY home_team, away_team ORDER BY pos
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_gap FROM gaps)
SELECT home_team, away_team, match_date, season, next_date, next_season FROM mx WHERE max_gap <= 6
"""

STORE_DUPLICATE_MATCHES_SQL = f"""
WITH s AS (
  SELECT id, upper(nullif({_TRIM.format(c='div')}, '')) AS div, CAST(date_time AS DATE) AS match_date,
         {_NAME.format(c='home_team')} AS home_team, {_NAME.format(c='away_team')} AS away_team,
         fthg, ftag
  FROM football)
SELECT div, match_date, home_team, away_team, count(*) AS copies, list_sort(list(id)) AS ids,
       count(DISTINCT (coalesce(CAST(fthg AS VARCHAR), '~'), coalesce(CAST(ftag AS VARCHAR), '~'))) > 1
         AS scores_differ
FROM s GROUP BY div, match_date, home_team, away_team HAVING count(*) > 1
"""

TEAM_NAME_VARIANTS_SQL = f"""
WITH sides AS (SELECT home_team AS raw FROM match_lines UNION ALL SELECT away_team FROM match_lines),
c AS (SELECT raw, {_NAME.format(c='raw')} AS canonical FROM sides WHERE raw IS NOT NULL)
SELECT canonical, list_sort(list(DISTINCT raw)) AS variants, count(*) AS lines
FROM c WHERE canonical IS NOT NULL GROUP BY canonical HAVING count(DISTINCT raw) > 1
"""

HEADER_DRIFT_SQL = """
WITH names AS (SELECT DISTINCT unnest(header) AS column_name FROM feed_files)
SELECT f.file_id, f.season, f.div, n.column_name,
       CAST(nullif(list_position(f.header, n.column_name), 0) AS INT) AS position,
       list_position(f.header, n.column_name) IS NOT NULL
         AND list_position(f.header, n.column_name) > 0 AS present
FROM feed_files f, names n
"""

FIRST_PER_TEAM_DAY_SQL = "WITH " + CLEAN_MATCHES_CTE + """,
s1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_date, home_team
                                                   ORDER BY season, division, away_team) AS r1
                      FROM clean) WHERE r1 = 1),
s2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_date, away_team
                                                   ORDER BY season, division, home_team) AS r2
                      FROM s1) WHERE r2 = 1)
SELECT season, division, match_date, home_team, away_team FROM s2
"""

_SIDES_JOIN = """
LEFT JOIN league h ON h.season = c.season AND h.division = c.division AND h.team = c.home_team
LEFT JOIN league a ON a.season = c.season AND a.division = c.division AND a.team = c.away_team"""

PRIOR_SEASON_ENRICHMENT_SQL = "WITH " + _league_cte(0) + """
SELECT c.season, c.division, c.match_date, c.home_team, c.away_team,
       h.prev_division AS home_prev_division, h.div_change AS home_div_change,
       h.prev_position AS home_prev_position, a.prev_division AS away_prev_division,
       a.div_change AS away_div_change, a.prev_position AS away_prev_position
FROM clean c""" + _SIDES_JOIN


def _form_cols(lo: int, hi: int, suffix: str) -> list[str]:
    frame = f"ROWS BETWEEN {lo} PRECEDING AND {'CURRENT ROW' if hi == 0 else str(hi) + ' PRECEDING'}"
    home = [("hg", "home_goals"), ("hga", "away_goals"), ("hs", "home_shots"), ("hsa", "away_shots")]
    away = [("ag", "away_goals"), ("aga", "home_goals"), ("as", "away_shots"), ("asa", "home_shots")]
    cols = [f"avg(CAST({c} AS DOUBLE)) OVER (wh {frame}) AS {n}{suffix}" for n, c in home]
    cols += [f"avg(CAST({c} AS DOUBLE)) OVER (wa {frame}) AS {n}{suffix}" for n, c in away]
    return cols


# Pre-match predictors of every match after the earliest season: prior-season
# standing of both sides, lag-1 shots, prior form, market odds, total goals.
_PRE_MATCH_CTE = "WITH " + _league_cte(0) + """,
base AS (SELECT * FROM clean WHERE season <> (SELECT min(season) FROM clean)),
f AS (
  SELECT season, division, match_date, home_team, away_team,
         lag(home_shots) OVER wh AS hs_l1, lag(away_shots) OVER wh AS hsa_l1,
         lag(away_shots) OVER wa AS as_l1, lag(home_shots) OVER wa AS asa_l1,
         """ + ", ".join(_form_cols(6, 1, "_ravg_l1")) + """,
         avg_over_odds, CAST(home_goals + away_goals AS INT) AS total_goals
  FROM base""" + _SIDE_WINDOWS + """),
pre AS (
  SELECT c.*, h.div_change AS home_div_change, h.prev_position AS home_prev_position,
         a.div_change AS away_div_change, a.prev_position AS away_prev_position
  FROM f c""" + _SIDES_JOIN + """)
"""
_FORM_L1 = ["hg_ravg_l1", "hga_ravg_l1", "hs_ravg_l1", "hsa_ravg_l1",
            "ag_ravg_l1", "aga_ravg_l1", "as_ravg_l1", "asa_ravg_l1"]
_REGRESSION_COLUMNS = (["home_div_change", "away_div_change", "home_prev_position",
                        "away_prev_position", "hs_l1", "hsa_l1", "as_l1", "asa_l1"]
                       + _FORM_L1 + ["avg_over_odds", "total_goals"])
_CLASSIFICATION_COLUMNS = [c for c in _REGRESSION_COLUMNS
                           if c not in ("home_div_change", "home_prev_position")]

REGRESSION_FRAME_SQL = _PRE_MATCH_CTE + """
SELECT season, division, match_date, home_team, away_team, home_div_change, away_div_change,
       home_prev_position, away_prev_position, hs_l1, hg_ravg_l1, avg_over_odds, total_goals
FROM pre WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _REGRESSION_COLUMNS)

_CLASSIFICATION_CTE = _PRE_MATCH_CTE + """,
cf AS (SELECT *, CASE WHEN total_goals > 2.5 THEN 'Y' ELSE 'N' END AS ga_2_5 FROM pre
       WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _CLASSIFICATION_COLUMNS) + ")"

CLASSIFICATION_FRAME_SQL = _CLASSIFICATION_CTE + """
SELECT season, division, match_date, home_team, away_team, away_div_change, away_prev_position,
       hs_l1, hg_ravg_l1, avg_over_odds, ga_2_5 FROM cf
"""

CLASS_BALANCE_SQL = _CLASSIFICATION_CTE + """
SELECT ga_2_5, count(*) AS rows, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM cf GROUP BY ga_2_5
"""


def _half_even_ratio(num: str, den: str, places: int) -> str:
    """num / den rounded half to even, in exact integer arithmetic (den > 0)."""
    scale = 10 ** places
    a = f"(abs(CAST({num} AS HUGEINT)) * {scale})"
    d = f"CAST({den} AS HUGEINT)"
    q, r = f"({a} // {d})", f"({a} % {d})"
    return (f"CASE WHEN {den} IS NULL OR {den} = 0 OR {num} IS NULL THEN NULL ELSE "
            f"CAST(sign({num}) * ({q} + CASE WHEN 2 * {r} > {d} THEN 1 "
            f"WHEN 2 * {r} = {d} THEN {q} % 2 ELSE 0 END) AS DOUBLE) / {scale} END")


# Meetings of each ordered pair after the earliest season, in order.
_MEETINGS = _BASE + """,
m AS (SELECT home_team, away_team, match_date, season, division, max_over_odds,
             CAST(home_goals + away_goals AS INT) AS tg,
             row_number() OVER w AS pos, count(*) OVER (PARTITION BY home_team, away_team) AS n
      FROM base WINDOW w AS (PARTITION BY home_team, away_team ORDER BY match_date, season, division))"""


def _h2h_bets_cte(params: str) -> str:
    """Bets of every rule in ``params`` (a query with columns thresh, matches, goals)."""
    part = "PARTITION BY thresh, matches, goals, home_team, away_team"
    return _MEETINGS + f""",
params AS ({params}),
walk AS (SELECT p.thresh, p.matches, p.goals, m.*, coalesce(m.tg >= p.goals, false) AS hit
         FROM m, params p WHERE m.pos < m.n AND p.thresh >= 1),
cum AS (SELECT *, sum(CAST(hit AS INT)) OVER ({part} ORDER BY pos) AS hits FROM walk),
cand AS (SELECT * FROM cum WHERE hit AND hits % thresh = 0),
gaps AS (SELECT *, pos - coalesce(lag(pos) OVER ({part} ORDER BY pos), 0) AS gap FROM cand),
mx AS (SELECT *, max(gap) OVER ({part} ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS max_gap FROM gaps),
sig AS (SELECT thresh, matches, goals, home_team, away_team, pos FROM mx WHERE max_gap <= matches),
bets AS (SELECT DISTINCT s.thresh, s.matches, s.goals, b.season, b.division, b.match_date,
                b.home_team, b.away_team, b.tg, b.max_over_odds
         FROM sig s JOIN m b ON b.home_team = s.home_team AND b.away_team = s.away_team
                             AND b.pos = s.pos + 1),
settled AS (SELECT *, CASE WHEN tg > 2.5 THEN max_over_odds WHEN tg <= 2.5 THEN 0 END AS ret
            FROM bets)"""


H2H_BACKTEST_LEDGER_SQL = _h2h_bets_cte("SELECT 3 AS thresh, 6 AS matches, 4 AS goals") + """
SELECT season, division, match_date, home_team, away_team, tg AS total_goals,
       thresh AS threshold, matches AS prev_matches, goals AS min_goals, 1.0 AS stake,
       ret AS bet_return, ret - 1.0 AS profit
FROM settled
"""

_MONEY_SUMS = """
  count(*) FILTER (WHERE ret IS NOT NULL) AS bets,
  count(*) FILTER (WHERE ret IS NOT NULL AND tg > 2.5) AS won,
  coalesce(round_even(sum(CASE WHEN ret IS NOT NULL THEN CAST(1 AS DECIMAL(18, 4)) END), 2), 0)
    AS staked_d,
  coalesce(round_even(sum(CAST(ret AS DECIMAL(18, 4))), 2), 0) AS returns_d,
  coalesce(round_even(sum(CAST(ret - 1 AS DECIMAL(18, 4))), 2), 0) AS profit_d"""

_ROI = _half_even_ratio("CAST(profit_d * 100 AS BIGINT)", "CAST(staked_d * 100 AS BIGINT)", 2)

H2H_BACKTEST_SUMMARY_SQL = _h2h_bets_cte("SELECT 3 AS thresh, 6 AS matches, 4 AS goals") + """,
agg AS (SELECT count(*) FILTER (WHERE ret IS NULL) AS no_odds,
               median(thresh) FILTER (WHERE ret IS NOT NULL) AS threshold,
               median(matches) FILTER (WHERE ret IS NOT NULL) AS prev_matches,
               median(goals) FILTER (WHERE ret IS NOT NULL) AS min_goals, """ + _MONEY_SUMS + """
        FROM settled)
SELECT bets, no_odds, won, """ + _half_even_ratio("won", "bets", 2) + """ AS win_rate,
       CAST(threshold AS DOUBLE) AS threshold, CAST(prev_matches AS DOUBLE) AS prev_matches,
       CAST(min_goals AS DOUBLE) AS min_goals, CAST(staked_d AS DOUBLE) AS staked,
       CAST(returns_d AS DOUBLE) AS returns, CAST(profit_d AS DOUBLE) AS profit, """ + _ROI + """ AS roi
FROM agg
"""

H2H_PARAMETER_SWEEP_SQL = _h2h_bets_cte(
    "SELECT t.thresh, w.matches, g.goals FROM range(1, 5) t(thresh), range(3, 9) w(matches), "
    "range(2, 6) g(goals)") + """,
grid AS (SELECT CAST(t.thresh AS INT) AS thresh, CAST(w.matches AS INT) AS matches,
                CAST(g.goals AS INT) AS goals
         FROM range(1, 5) t(thresh), range(3, 9) w(matches), range(2, 6) g(goals)),
per AS (SELECT thresh, matches, goals, """ + _MONEY_SUMS + """
        FROM settled GROUP BY thresh, matches, goals),
j AS (SELECT g.thresh, g.matches, g.goals, coalesce(p.bets, 0) AS bets, coalesce(p.won, 0) AS won,
             coalesce(p.staked_d, 0) AS staked_d, coalesce(p.returns_d, 0) AS returns_d,
             coalesce(p.profit_d, 0) AS profit_d
      FROM grid g LEFT JOIN per p ON p.thresh = g.thresh AND p.matches = g.matches
                                   AND p.goals = g.goals)
SELECT thresh, matches, goals, CAST(bets AS BIGINT) AS bets, CAST(won AS BIGINT) AS won,
       CAST(staked_d AS DOUBLE) AS staked, CAST(returns_d AS DOUBLE) AS returns,
       CAST(profit_d AS DOUBLE) AS profit, """ + _ROI + """ AS roi
FROM j
"""

_TIME_RE = r"'^(\d{1,2}):(\d{2})$'"
_KICKOFF = (f"CASE WHEN match_date IS NULL THEN NULL "
            f"WHEN NOT has_time THEN CAST(match_date AS TIMESTAMP) + INTERVAL 15 HOUR "
            f"WHEN regexp_matches(trim(time_text), {_TIME_RE}) THEN try(make_timestamp("
            f"year(match_date), month(match_date), day(match_date), "
            f"CAST(regexp_extract(trim(time_text), {_TIME_RE}, 1) AS BIGINT), "
            f"CAST(regexp_extract(trim(time_text), {_TIME_RE}, 2) AS BIGINT), 0.0)) END")

KICKOFF_TIMESTAMPS_SQL = "WITH " + CURRENT_LINES_CTE + f"""
SELECT DISTINCT file_id, line_no, match_date, {_KICKOFF} AS kickoff FROM parsed
"""

_DB_ROWS_CTE = "WITH " + CURRENT_LINES_CTE + f""",
db AS (SELECT div, {_KICKOFF} AS date_time, home_team, away_team FROM parsed
       WHERE nullif(trim(div), '') IS NOT NULL)
"""

CONSTRAINT_VIOLATIONS_SQL = _DB_ROWS_CTE + """,
rows AS (SELECT * FROM db WHERE date_time IS NOT NULL)
SELECT rule, (SELECT count(*) FROM rows) AS rows, violations FROM (
  SELECT 'id_not_null' AS rule, 0 AS violations
  UNION ALL SELECT 'id_unique', 0
  UNION ALL SELECT 'div_not_null', count(*) FILTER (WHERE div IS NULL) FROM rows
  UNION ALL SELECT 'date_time_not_null', count(*) FILTER (WHERE date_time IS NULL) FROM rows
  UNION ALL SELECT 'home_team_not_null', count(*) FILTER (WHERE home_team IS NULL) FROM rows
  UNION ALL SELECT 'away_team_not_null', count(*) FILTER (WHERE away_team IS NULL) FROM rows
  UNION ALL SELECT 'div_length', count(*) FILTER (WHERE length(div) > 50) FROM rows
  UNION ALL SELECT 'home_team_length', count(*) FILTER (WHERE length(home_team) > 50) FROM rows
  UNION ALL SELECT 'away_team_length', count(*) FILTER (WHERE length(away_team) > 50) FROM rows)
"""


QUARANTINE_BAD_LINES_SQL = "WITH " + CURRENT_LINES_CTE + """,
flags AS (
  SELECT *, nullif(trim(div), '') IS NULL AND nullif(trim(date_text), '') IS NULL
            AND nullif(trim(home_team), '') IS NULL AND nullif(trim(away_team), '') IS NULL
              AS is_blank,
         division IS NOT NULL AND match_date IS NOT NULL AND home_n IS NOT NULL
           AND away_n IS NOT NULL AS is_valid
  FROM parsed),
firsts AS (
  SELECT season, division, match_date, home_n, away_n, min((line_no, file_id)) AS first_line
  FROM flags WHERE is_valid GROUP BY season, division, match_date, home_n, away_n),
reasons AS (
  SELECT f.file_id, f.line_no, f.date_text, f.div,
         CASE WHEN f.is_blank THEN 'blank'
              WHEN f.division IS NULL THEN 'no_division'
              WHEN f.match_date IS NULL THEN 'bad_date'
              WHEN f.home_n IS NULL OR f.away_n IS NULL THEN 'no_team'
              WHEN (f.line_no, f.file_id) <> x.first_line THEN 'repeat' END AS reason
  FROM flags f LEFT JOIN firsts x
    ON f.is_valid AND x.season = f.season AND x.division = f.division
       AND x.match_date = f.match_date AND x.home_n = f.home_n AND x.away_n = f.away_n)
SELECT DISTINCT file_id, line_no, reason, date_text, div FROM reasons WHERE reason IS NOT NULL
"""

# Valid lines of every landed file, all versions and seasons, keyed as in
# cleaning; repeats within one file keep the lowest line number.
FILE_MATCHES_CTE = f"""
atl AS (SELECT l.*, f.season, f.feed, f.version, f.landed_at, f.div AS file_div
        FROM match_lines l JOIN feed_files f USING (file_id)),
atyped AS (SELECT atl.*, {_TRIM.format(c='date_text')} AS dt,
                  upper(nullif({_TRIM.format(c='div')}, '')) AS division,
                  {_NAME.format(c='home_team')} AS home_n, {_NAME.format(c='away_team')} AS away_n
           FROM atl),
aparsed AS (SELECT *, {_DATE} AS match_date FROM atyped),
fm AS (SELECT * FROM (
         SELECT *, row_number() OVER (PARTITION BY file_id, season, division, match_date, home_n,
                                                   away_n ORDER BY line_no) AS frn
         FROM aparsed WHERE division IS NOT NULL AND match_date IS NOT NULL
                            AND home_n IS NOT NULL AND away_n IS NOT NULL) WHERE frn = 1)
"""

RESTATED_SCORES_SQL = "WITH " + FILE_MATCHES_CTE + """,
cur AS (SELECT feed, season, div AS file_div, file_id AS cur_file_id FROM (
          SELECT *, row_number() OVER (PARTITION BY feed, season, div
                                       ORDER BY version DESC, landed_at DESC, file_id DESC) AS rn
          FROM feed_files) WHERE rn = 1),
tagged AS (SELECT fm.*, cur.cur_file_id FROM fm JOIN cur USING (feed, season, file_div)),
new AS (SELECT * FROM tagged WHERE file_id = cur_file_id),
old AS (SELECT * FROM tagged WHERE file_id <> cur_file_id)
SELECT o.season, o.division, o.match_date, o.home_n AS home_team, o.away_n AS away_team,
       o.version AS old_version, n.version AS new_version, o.fthg AS old_home_goals,
       o.ftag AS old_away_goals, n.fthg AS new_home_goals, n.ftag AS new_away_goals
FROM old o JOIN new n ON o.feed = n.feed AND o.season = n.season AND o.division = n.division
  AND o.match_date = n.match_date AND o.home_n = n.home_n AND o.away_n = n.away_n
WHERE (o.fthg IS DISTINCT FROM n.fthg OR o.ftag IS DISTINCT FROM n.ftag)
  AND o.version < n.version
"""

_UPSERT_CTE = "WITH " + FILE_MATCHES_CTE + """,
upsert AS (
  SELECT season, division, match_date, home_n AS home_team, away_n AS away_team,
         fthg AS home_goals, ftag AS away_goals, home_shots, away_shots,
         coalesce(bbmx_over, max_over) AS max_over_odds, version
  FROM (SELECT *, row_number() OVER (PARTITION BY season, division, match_date, home_n, away_n
                                     ORDER BY version DESC, landed_at DESC, file_id DESC) AS urn
        FROM fm) WHERE urn = 1)
"""

UPSERT_RESULTS_STORE_SQL = _UPSERT_CTE + "SELECT * FROM upsert"

STORE_RECONCILE_SQL = _UPSERT_CTE + f""",
st AS (SELECT upper(nullif({_TRIM.format(c='div')}, '')) AS division,
              CAST(date_time AS DATE) AS match_date,
              {_NAME.format(c='home_team')} AS home_team, {_NAME.format(c='away_team')} AS away_team,
              fthg, ftag FROM football),
sc AS (SELECT division, match_date, home_team, away_team, count(*) AS copies
       FROM st GROUP BY division, match_date, home_team, away_team),
fd AS (SELECT division, match_date, home_team, away_team, home_goals, away_goals FROM (
         SELECT *, row_number() OVER (PARTITION BY division, match_date, home_team, away_team
                                      ORDER BY season DESC) AS r FROM upsert)
       WHERE r = 1),
dif AS (SELECT st.division, st.match_date, st.home_team, st.away_team,
               bool_or(st.fthg IS DISTINCT FROM fd.home_goals
                       OR st.ftag IS DISTINCT FROM fd.away_goals) AS differs
        FROM st JOIN fd ON st.division = fd.division AND st.match_date = fd.match_date
                       AND st.home_team = fd.home_team AND st.away_team = fd.away_team
        GROUP BY st.division, st.match_date, st.home_team, st.away_team),
j AS (SELECT coalesce(sc.division, fd.division) AS division,
             coalesce(sc.match_date, fd.match_date) AS match_date,
             coalesce(sc.home_team, fd.home_team) AS home_team,
             coalesce(sc.away_team, fd.away_team) AS away_team,
             sc.copies, fd.division IS NOT NULL AS in_feed
      FROM sc FULL OUTER JOIN fd ON sc.division = fd.division AND sc.match_date = fd.match_date
                                 AND sc.home_team = fd.home_team AND sc.away_team = fd.away_team)
SELECT j.division, j.match_date, j.home_team, j.away_team,
       CASE WHEN j.copies IS NULL THEN 'feed_only' WHEN NOT j.in_feed THEN 'store_only'
            WHEN dif.differs THEN 'score_differs' ELSE 'same' END AS status,
       CAST(coalesce(j.copies, 0) AS BIGINT) AS store_copies
FROM j LEFT JOIN dif ON j.in_feed AND dif.division = j.division AND dif.match_date = j.match_date
                    AND dif.home_team = j.home_team AND dif.away_team = j.away_team
"""

STANDINGS_SORTED_SQL = "WITH " + _league_cte(0) + """
SELECT season, division, team, points, goal_diff, final_position,
       row_number() OVER (ORDER BY season ASC NULLS LAST, tier DESC NULLS LAST,
                          division ASC NULLS LAST, points DESC NULLS LAST,
                          goal_diff DESC NULLS LAST, team ASC NULLS LAST) AS display_rank
FROM league
"""

GAMES_PLAYED_CROSSTAB_SQL = "WITH " + _league_cte(0) + """,
p AS (SELECT DISTINCT played FROM league),
s AS (SELECT DISTINCT season FROM league)
SELECT p.played, s.season, count(l.team) AS teams
FROM p CROSS JOIN s LEFT JOIN league l ON l.played IS NOT DISTINCT FROM p.played
                                      AND l.season = s.season
GROUP BY p.played, s.season
"""

_CLEAN_COLUMN_NAMES = ["season", "division", "match_date", "home_team", "away_team",
                       "home_goals", "away_goals", "ht_home_goals", "ht_away_goals", "result",
                       "home_shots", "away_shots", "max_over_odds", "max_under_odds",
                       "avg_over_odds", "matchup"]
_NULL_COUNTS = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS n_{c}" for c in _CLEAN_COLUMN_NAMES)

NULL_PROFILE_SQL = "WITH " + CLEAN_MATCHES_CTE + f""",
per AS (SELECT season AS s, count(*) AS rows, {_NULL_COUNTS} FROM clean GROUP BY season
        UNION ALL SELECT 'ALL', count(*), {_NULL_COUNTS} FROM clean)
""" + " UNION ALL ".join(
    f"SELECT s AS season, '{c}' AS column_name, rows, n_{c} AS nulls, "
    f"CAST(n_{c} AS DOUBLE) / rows AS null_share FROM per" for c in _CLEAN_COLUMN_NAMES)

# Every match_lines column but the line's identity.
_RAW_LINE_COLUMNS = ["div", "date_text", "time_text", "home_team", "away_team", "fthg", "ftag",
                     "ftr", "hthg", "htag", "htr", "home_shots", "away_shots", "home_target",
                     "away_target", "referee", "attendance", "odds_home", "odds_draw", "odds_away",
                     "bb_books", "bbmx_over", "bbav_over", "bbmx_under", "bbav_under", "max_over",
                     "avg_over", "max_under", "avg_under"]

DROP_SPARSE_COLUMNS_SQL = "WITH " + CLEAN_MATCHES_CTE + """,
kept AS (SELECT * FROM ranked WHERE rn = 1),
counts AS (SELECT count(*) AS rows, """ + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_{c}" for c in _RAW_LINE_COLUMNS) + """ FROM kept)
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, rows, n_{c} AS nulls, CAST(n_{c} AS DOUBLE) / rows AS share, "
    f"CAST(n_{c} AS DOUBLE) / rows <= 0.2 AS kept FROM counts" for c in _RAW_LINE_COLUMNS)

# Source header name of each reported match_lines column.
_INGEST_HEADER_NAMES = {
    "div": "Div", "date_text": "Date", "time_text": "Time", "home_team": "HomeTeam", "away_team": "AwayTeam",
    "fthg": "FTHG", "ftag": "FTAG", "ftr": "FTR", "hthg": "HTHG", "htag": "HTAG", "htr": "HTR",
    "home_shots": "HS", "away_shots": "AS", "home_target": "HST", "away_target": "AST", "referee": "Referee",
    "attendance": "Attendance", "odds_home": "B365H", "odds_draw": "B365D", "odds_away": "B365A", "bb_books": "Bb1X2",
    "bbmx_over": "BbMx>2.5", "bbav_over": "BbAv>2.5", "bbmx_under": "BbMx<2.5", "bbav_under": "BbAv<2.5",
    "max_over": "Max>2.5", "avg_over": "Avg>2.5", "max_under": "Max<2.5", "avg_under": "Avg<2.5"}

INGEST_SEASON_FILES_SQL = """
SELECT l.file_id, l.line_no, f.feed, f.season, f.div AS file_div, f.version, f.landed_at, """ + \
    ", ".join(f"CASE WHEN f.header IS NULL OR list_contains(f.header, '{n}') THEN l.{c} END AS {c}"
              for c, n in _INGEST_HEADER_NAMES.items()) + """
FROM match_lines l LEFT JOIN feed_files f USING (file_id)
"""

MERGED_RESULTS_CSV_SQL = "WITH " + CLEAN_MATCHES_CTE + """
SELECT season, division, match_date, home_team, away_team, home_goals, away_goals, max_over_odds
FROM clean
"""

EXPORT_TABLES_CSV_SQL = "WITH " + _league_cte(0) + """
SELECT season, division, team, played, points, final_position, div_change FROM league
"""


# The regression frame: complete rows of the 17 predictors and the label.
_REGRESSION_FRAME_CTE = _PRE_MATCH_CTE + """,
rf AS (SELECT * FROM pre WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _REGRESSION_COLUMNS) + ")"

_NUMERIC = [c for c in _REGRESSION_COLUMNS if c not in ("home_div_change", "away_div_change")]
_NUMERIC_PREDICTORS = [c for c in _NUMERIC if c != "total_goals"]


def _pair_corr(a: str, b: str) -> str:
    if a == b:
        return "1.0"
    return (f"CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 "
            f"THEN corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END")


_CORR_CTE = _REGRESSION_FRAME_CTE + """,
cm AS (SELECT """ + ", ".join(f"{_pair_corr(a, b)} AS c__{a}__{b}"
                             for a in _NUMERIC for b in _NUMERIC) + """ FROM rf),
corr_long AS (""" + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, c__{a}__{b} AS corr FROM cm"
    for a in _NUMERIC for b in _NUMERIC) + ")"

CORRELATION_MATRIX_SQL = _CORR_CTE + " SELECT col_a, col_b, corr FROM corr_long"

CORRELATED_FEATURES_SQL = _CORR_CTE + """,
off AS (SELECT * FROM corr_long
        WHERE col_a <> col_b AND col_a <> 'total_goals' AND col_b <> 'total_goals'),
ma AS (SELECT col_a AS column_name, avg(abs(corr)) AS mean_abs FROM off GROUP BY col_a),
hot AS (SELECT o.col_a, o.col_b, a.mean_abs AS ma_a, b.mean_abs AS ma_b
        FROM off o JOIN ma a ON a.column_name = o.col_a JOIN ma b ON b.column_name = o.col_b
        WHERE o.col_a < o.col_b AND abs(o.corr) > 0.7),
flagged AS (SELECT CASE WHEN ma_a > ma_b THEN col_a WHEN ma_b > ma_a THEN col_b
                        ELSE greatest(col_a, col_b) END AS column_name FROM hot)
SELECT f.column_name, ma.mean_abs, count(*) AS pairs
FROM flagged f JOIN ma USING (column_name) GROUP BY f.column_name, ma.mean_abs
"""

SUMMARY_STATS_SQL = _REGRESSION_FRAME_CTE + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"avg(CAST({c} AS DOUBLE)) AS mean, quantile_cont({c}, 0.75) AS q3, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM rf" for c in _NUMERIC)

SPLIT_BY_CLASS_SQL = _CLASSIFICATION_CTE + """
SELECT ga_2_5, count(*) AS rows, (7 * count(*) + 9) // 10 AS train_rows,
       count(*) - (7 * count(*) + 9) // 10 AS test_rows
FROM cf GROUP BY ga_2_5
"""

SPLIT_BY_QUANTILE_SQL = _REGRESSION_FRAME_CTE + """,
q AS (SELECT unnest(list_distinct(list_value(
        quantile_cont(total_goals, 0.0), quantile_cont(total_goals, 0.25),
        quantile_cont(total_goals, 0.5), quantile_cont(total_goals, 0.75),
        quantile_cont(total_goals, 1.0)))) AS b FROM rf),
bounds AS (SELECT b AS lower, lead(b) OVER (ORDER BY b) AS upper,
                  row_number() OVER (ORDER BY b) AS i FROM q),
bins AS (SELECT * FROM bounds WHERE upper IS NOT NULL),
counted AS (SELECT bins.lower, bins.upper, count(rf.total_goals) AS rows
            FROM bins LEFT JOIN rf ON rf.total_goals <= bins.upper
                                  AND (rf.total_goals > bins.lower
                                       OR (bins.i = 1 AND rf.total_goals >= bins.lower))
            GROUP BY bins.lower, bins.upper)
SELECT CAST(lower AS DOUBLE) AS lower, CAST(upper AS DOUBLE) AS upper, rows,
       (7 * rows + 9) // 10 AS train_rows, rows - (7 * rows + 9) // 10 AS test_rows
FROM counted
"""

REPEATED_FOLDS_SQL = _CLASSIFICATION_CTE + """,
tr AS (SELECT ga_2_5, (7 * count(*) + 9) // 10 AS rows FROM cf GROUP BY ga_2_5)
SELECT CAST(r.i AS INT) AS repeat, ga_2_5, rows, rows // 10 AS min_fold_rows,
       (rows + 9) // 10 AS max_fold_rows, 10 AS folds
FROM tr, range(1, 4) r(i)
"""


def _contrast_sql(c: str) -> str:
    return (f"CASE {c} WHEN 'Up' THEN -1 / sqrt(2) WHEN 'None' THEN 0.0 WHEN 'Down' THEN 1 / sqrt(2) END"
            f" AS {c}_lin, CASE {c} WHEN 'Up' THEN 1 / sqrt(6) WHEN 'None' THEN -2 / sqrt(6) "
            f"WHEN 'Down' THEN 1 / sqrt(6) END AS {c}_quad")


_ENCODED_CTE = _REGRESSION_FRAME_CTE + """,
enc AS (SELECT *, """ + _contrast_sql("home_div_change") + ", " + _contrast_sql("away_div_change") \
    + " FROM rf)"

ORDERED_FACTOR_ENCODING_SQL = _ENCODED_CTE + """
SELECT season, division, match_date, home_team, away_team, home_div_change_lin,
       home_div_change_quad, away_div_change_lin, away_div_change_quad FROM enc
"""

_STANDARDIZED = _NUMERIC_PREDICTORS + ["home_div_change_lin", "home_div_change_quad",
                                       "away_div_change_lin", "away_div_change_quad"]

STANDARDIZE_FEATURES_SQL = _ENCODED_CTE + ", " + ", ".join(
    f"""st_{c} AS (SELECT avg(CAST({c} AS DOUBLE)) AS m, stddev_samp(CAST({c} AS DOUBLE)) AS sd
                  FROM enc)""" for c in _STANDARDIZED) + " " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, any_value(s.m) AS mean, any_value(s.sd) AS sd,
       CASE WHEN any_value(s.sd) > 0 THEN avg((enc.{c} - s.m) / s.sd) END AS z_mean,
       CASE WHEN any_value(s.sd) > 0 THEN stddev_samp((enc.{c} - s.m) / s.sd) END AS z_sd
FROM enc, st_{c} s""" for c in _STANDARDIZED)

MARKET_CLASSIFICATION_METRICS_SQL = "WITH " + CLEAN_MATCHES_CTE + """,
p AS (SELECT season, CAST(round_even(CAST(1 AS DECIMAL(20,6)) /
                     nullif(CAST(avg_over_odds AS DECIMAL(20,6)), 0), 2) AS DOUBLE) AS implied_prob,
             home_goals + away_goals > 2.5 AS pos
      FROM clean WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL),
v AS (SELECT season AS grp, implied_prob, pos FROM p WHERE implied_prob IS NOT NULL
      UNION ALL SELECT 'ALL', implied_prob, pos FROM p WHERE implied_prob IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY grp ORDER BY implied_prob)
               + (count(*) OVER (PARTITION BY grp, implied_prob) - 1) / 2.0 AS avg_rank FROM v)
SELECT grp AS season, count(*) AS rows,
       CASE WHEN count(*) FILTER (WHERE pos) > 0 AND count(*) FILTER (WHERE NOT pos) > 0 THEN
         (sum(avg_rank) FILTER (WHERE pos)
          - count(*) FILTER (WHERE pos) * (count(*) FILTER (WHERE pos) + 1) / 2.0)
         / (count(*) FILTER (WHERE pos) * count(*) FILTER (WHERE NOT pos)) END AS auc,
       avg(CASE WHEN implied_prob > 0.5 THEN 1.0 ELSE 0.0 END) FILTER (WHERE pos) AS sensitivity,
       avg(CASE WHEN implied_prob <= 0.5 THEN 1.0 ELSE 0.0 END) FILTER (WHERE NOT pos) AS specificity
FROM r GROUP BY grp
"""

_PREDICTORS = [c for c in _REGRESSION_COLUMNS if c != "total_goals"]

NEAR_ZERO_VARIANCE_SQL = _REGRESSION_FRAME_CTE + ", " + ", ".join(
    f"""f_{c} AS (SELECT count(*) AS n, row_number() OVER (ORDER BY count(*) DESC) AS k
               FROM rf GROUP BY {c})""" for c in _PREDICTORS) + " " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       CAST(max(n) FILTER (WHERE k = 1) AS DOUBLE) / max(n) FILTER (WHERE k = 2) AS freq_ratio,
       100.0 * count(*) / sum(n) AS unique_pct, count(*) = 1 AS zero_var,
       count(*) = 1 OR (CAST(max(n) FILTER (WHERE k = 1) AS DOUBLE) / max(n) FILTER (WHERE k = 2) > 19
                        AND 100.0 * count(*) / sum(n) <= 10) AS nzv
FROM f_{c}""" for c in _PREDICTORS)


STATEMENTS = {
    "latest_file_versions": LATEST_FILE_VERSIONS_SQL,
    "restatement_lag": RESTATEMENT_LAG_SQL,
    "parse_match_dates": PARSE_MATCH_DATES_SQL,
    "clean_matches": CLEAN_MATCHES_SQL,
    "home_table": HOME_TABLE_SQL,
    "away_table": AWAY_TABLE_SQL,
    "league_table": LEAGUE_TABLE_SQL,
    "league_table_away_loss_point": LEAGUE_TABLE_AWAY_LOSS_POINT_SQL,
    "division_moves": DIVISION_MOVES_SQL,
    "goal_outcomes": GOAL_OUTCOMES_SQL,
    "over_under_returns": OVER_UNDER_RETURNS_SQL,
    "implied_probabilities": IMPLIED_PROBABILITIES_SQL,
    "meeting_index": MEETING_INDEX_SQL,
    "drop_first_season": DROP_FIRST_SEASON_SQL,
    "count_rows_and_pairs": COUNT_ROWS_AND_PAIRS_SQL,
    "latest_matches": LATEST_MATCHES_SQL,
    "shot_lags": SHOT_LAGS_SQL,
    "rolling_form": ROLLING_FORM_SQL,
    "prior_form": PRIOR_FORM_SQL,
    "h2h_signals": H2H_SIGNALS_SQL,
    "store_duplicate_matches": STORE_DUPLICATE_MATCHES_SQL,
    "team_name_variants": TEAM_NAME_VARIANTS_SQL,
    "header_drift": HEADER_DRIFT_SQL,
    "first_per_team_day": FIRST_PER_TEAM_DAY_SQL,
    "prior_season_enrichment": PRIOR_SEASON_ENRICHMENT_SQL,
    "regression_frame": REGRESSION_FRAME_SQL,
    "classification_frame": CLASSIFICATION_FRAME_SQL,
    "class_balance": CLASS_BALANCE_SQL,
    "h2h_backtest_ledger": H2H_BACKTEST_LEDGER_SQL,
    "h2h_backtest_summary": H2H_BACKTEST_SUMMARY_SQL,
    "h2h_parameter_sweep": H2H_PARAMETER_SWEEP_SQL,
    "kickoff_timestamps": KICKOFF_TIMESTAMPS_SQL,
    "constraint_violations": CONSTRAINT_VIOLATIONS_SQL,
    "quarantine_bad_lines": QUARANTINE_BAD_LINES_SQL,
    "restated_scores": RESTATED_SCORES_SQL,
    "upsert_results_store": UPSERT_RESULTS_STORE_SQL,
    "store_reconcile": STORE_RECONCILE_SQL,
    "standings_sorted": STANDINGS_SORTED_SQL,
    "games_played_crosstab": GAMES_PLAYED_CROSSTAB_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "drop_sparse_columns": DROP_SPARSE_COLUMNS_SQL,
    "ingest_season_files": INGEST_SEASON_FILES_SQL,
    "merged_results_csv": MERGED_RESULTS_CSV_SQL,
    "export_tables_csv": EXPORT_TABLES_CSV_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "correlated_features": CORRELATED_FEATURES_SQL,
    "summary_stats": SUMMARY_STATS_SQL,
    "split_by_class": SPLIT_BY_CLASS_SQL,
    "split_by_quantile": SPLIT_BY_QUANTILE_SQL,
    "repeated_folds": REPEATED_FOLDS_SQL,
    "ordered_factor_encoding": ORDERED_FACTOR_ENCODING_SQL,
    "standardize_features": STANDARDIZE_FEATURES_SQL,
    "market_classification_metrics": MARKET_CLASSIFICATION_METRICS_SQL,
    "near_zero_variance": NEAR_ZERO_VARIANCE_SQL,
    "season_form_table": SEASON_FORM_TABLE_SQL,
    "season_file_coverage": SEASON_FILE_COVERAGE_SQL,
    "odds_drift": "WITH " + CLEAN_MATCHES_CTE + ODDS_DRIFT_SQL,
    "market_calibration": "WITH " + CLEAN_MATCHES_CTE + MARKET_CALIBRATION_SQL,
    "outlier_odds_backtest": "WITH " + CLEAN_MATCHES_CTE + OUTLIER_ODDS_BACKTEST_SQL,
    "results_history": "WITH " + FILE_MATCHES_CTE + RESULTS_HISTORY_SQL,
}

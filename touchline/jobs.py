"""Runnable jobs: each takes a session and the folder holding the feed
tables and returns the job's result as a DataFrame.

Jobs that must leave files behind (tables, CSV, models) write them to a
fresh run folder under the shared checkpoint folder and return what they
read back, so the result shows what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans import (backtest, cleaning, features, history, modeling, prices, ratings, reports,
                             screening, standings, store)
from touchline.session import run_folder, shuffle_partitions, stored_by
from touchline.session import stored as store_table
from touchline.sources import feeds, files
from touchline.sources.tables import FeedTables


def _clean(spark: SparkSession, root: str, stored: bool = True) -> DataFrame:
    """Clean matches of the feed under ``root``.

    Jobs that read the clean table more than once (aggregates, windows and
    the scalar earliest season) get it stored once as a Parquet table in the
    shared checkpoint folder, so the parse and de-duplication run once and
    later plans start from the stored table.
    """
    t = FeedTables(spark, root)
    clean = cleaning.clean_matches(t.lines, t.files)
    return store_table(clean, "clean_matches") if stored else clean


def _clean_by_home_club(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """``columns`` of the clean matches, stored by home club: what is asked of a club's home
    matches or of a pair's meetings starts from rows that already stand together."""
    t = FeedTables(spark, root)
    parts = shuffle_partitions(spark)
    return stored_by(cleaning.matches_by_home_club(t.lines, t.files, parts).select(*columns),
                     "home_team", parts, "clean_matches")


def _league(spark: SparkSession, root: str, away_loss_points: int = 0) -> DataFrame:
    t = FeedTables(spark, root)
    return standings.league_table(_clean(spark, root), t.divisions, away_loss_points)


# ---- landed files -------------------------------------------------------

def latest_file_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current file per (feed, season, div) and how many files it supersedes."""
    return feeds.latest_file_versions(FeedTables(spark, root).files)


def header_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per file and known column name: position in the header, or absent."""
    return feeds.header_drift(FeedTables(spark, root).files)


def season_file_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Whether the files of every expected season and division have landed."""
    t = FeedTables(spark, root)
    return feeds.season_file_coverage(t.divisions, t.files, t.lines)


def restatement_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days between the first version of a season file and each restatement."""
    return feeds.restatement_lag(FeedTables(spark, root).files)


def parse_match_dates(spark: SparkSession, root: str) -> DataFrame:
    """Parsed match date of every distinct landed line."""
    return cleaning.parse_match_dates(FeedTables(spark, root).lines)


def team_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Club-name spellings that differ only in case or white space."""
    return cleaning.team_name_variants(FeedTables(spark, root).lines)


# ---- cleaning -----------------------------------------------------------

def clean_matches(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean match table and a per-reason count of dropped lines,
    and return the table read back."""
    t = FeedTables(spark, root)
    out = run_folder(spark, "clean_matches")
    dropped = cleaning.write_clean_matches(t.lines, t.files, f"{out}/matches")
    dropped.coalesce(1).write.mode("overwrite").parquet(f"{out}/dropped_lines")
    return spark.read.parquet(f"{out}/matches")


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write rejected lines of current files to a quarantine table and return it."""
    t = FeedTables(spark, root)
    out = run_folder(spark, "quarantine")
    cleaning.quarantine_bad_lines(t.lines, t.files).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def drop_sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    """Null share of every raw column after cleaning's row filters, and whether it is kept."""
    t = FeedTables(spark, root)
    return cleaning.drop_sparse_columns(t.lines, t.files)


# ---- standings ----------------------------------------------------------

def home_table(spark: SparkSession, root: str) -> DataFrame:
    """Home matches, points and goals per club and season, with ranks."""
    return standings.home_table(_clean(spark, root))


def away_table(spark: SparkSession, root: str) -> DataFrame:
    """Away matches, points and goals per club and season, with ranks."""
    return standings.away_table(_clean(spark, root))


def league_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the final league tables (3/1/0 scoring) and return them read back."""
    out = run_folder(spark, "league_table")
    _league(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def league_table_away_loss_point(spark: SparkSession, root: str) -> DataFrame:
    """League tables where an away loss earns one point."""
    return _league(spark, root, away_loss_points=1)


def division_moves(spark: SparkSession, root: str) -> DataFrame:
    """Each club's division move between consecutive observed seasons."""
    t = FeedTables(spark, root)
    hist = standings.league_table_with_history(_clean(spark, root), t.divisions)
    return standings.division_moves(hist)


def standings_sorted(spark: SparkSession, root: str) -> DataFrame:
    """League tables in display order with a global display rank."""
    t = FeedTables(spark, root)
    return standings.standings_sorted(_league(spark, root), t.divisions)


def season_form_table(spark: SparkSession, root: str) -> DataFrame:
    """Form, points and table position of every club after each of its rounds."""
    return standings.season_form(_clean(spark, root, stored=False))


def games_played_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Teams by games played and season, zeros included."""
    return standings.games_played_crosstab(store_table(_league(spark, root), "league_table"))


# ---- features -----------------------------------------------------------

def meeting_index(spark: SparkSession, root: str) -> DataFrame:
    """Meeting count and 1-based meeting number of each ordered pair."""
    from touchline.operators.history import meeting_index as _mi
    return _mi(_clean(spark, root, stored=False)).select(
        *cleaning.MATCH_KEY, "meetings", F.col("idx").cast("int").alias("idx"))


def goal_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Total goals, margin, the 0.5, 2.5 and 8.5 goal-line flags, band and
    month per match (``features.goal_outcomes`` gives all nine flags)."""
    return features.goal_outcomes(_clean(spark, root, stored=False)).select(
        *cleaning.MATCH_KEY, "total_goals", "home_margin", "ga_0", "ga_2", "ga_8",
        "goal_band", "month")


def over_under_returns(spark: SparkSession, root: str) -> DataFrame:
    """Settled one-unit over and under 2.5 bets per match."""
    return features.over_under_returns(_clean(spark, root, stored=False))


def implied_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Market probability and pick for over 2.5 goals per match."""
    return features.implied_probabilities(_clean(spark, root, stored=False))


def _priced(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return cleaning.priced_matches(t.lines, t.files)


def odds_drift(spark: SparkSession, root: str) -> DataFrame:
    """Distance of one bookmaker's result odds from the market average per match."""
    return prices.odds_drift(_priced(spark, root), FeedTables(spark, root).market_odds)


def market_calibration(spark: SparkSession, root: str) -> DataFrame:
    """How often bets win, and what they return, per bet type and price level."""
    return prices.market_calibration(_priced(spark, root))


def outlier_odds_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger of bets on prices above the market's fair odds, and return
    its balance day by day."""
    ledger = prices.outlier_odds_ledger(_priced(spark, root), FeedTables(spark, root).market_odds)
    return prices.daily_balance(store_table(ledger, "outlier_odds_ledger"))


def club_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Both clubs' strength before each match, from all earlier results."""
    return ratings.club_ratings(_clean(spark, root))


def drop_first_season(spark: SparkSession, root: str) -> DataFrame:
    """Clean matches of every season but the earliest."""
    return features.drop_first_season(_clean(spark, root)).select(*cleaning.MATCH_KEY)


def first_per_team_day(spark: SparkSession, root: str) -> DataFrame:
    """One match per club and day."""
    return features.first_per_team_day(_clean(spark, root, stored=False)).select(*cleaning.MATCH_KEY)


def prior_season_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Each side's prior-season division, division change and position."""
    m = _clean(spark, root)
    t = FeedTables(spark, root)
    out = features.prior_season_enrichment(m, standings.league_table(m, t.divisions))
    return out.select(*cleaning.MATCH_KEY, "home_prev_division", "home_div_change",
                      "home_prev_position", "away_prev_division", "away_div_change",
                      "away_prev_position")


def shot_lags(spark: SparkSession, root: str) -> DataFrame:
    """Shots of each side's previous home (or away) match and of the sixth
    one back; ``features.shot_lags`` gives all 24 lag columns."""
    return features.shot_lags(features.drop_first_season(_clean(spark, root))).select(
        *cleaning.MATCH_KEY, "hs_l1", "hsa_l1", "as_l1", "asa_l1",
        "hs_l6", "hsa_l6", "as_l6", "asa_l6")


def rolling_form(spark: SparkSession, root: str) -> DataFrame:
    """Six-match trailing means of goals and shots, current match included."""
    return features.rolling_form(features.drop_first_season(_clean(spark, root)))


def prior_form(spark: SparkSession, root: str) -> DataFrame:
    """Six-match means over the matches before kick-off."""
    return features.prior_form(features.drop_first_season(_clean(spark, root)))


def regression_frame(spark: SparkSession, root: str) -> DataFrame:
    """Complete pre-match predictors with total goals as the label."""
    return _regression_frame(spark, root).select(
        *cleaning.MATCH_KEY, "home_div_change", "away_div_change", "home_prev_position",
        "away_prev_position", "hs_l1", "hg_ravg_l1", "avg_over_odds", "total_goals")


def classification_frame(spark: SparkSession, root: str) -> DataFrame:
    """Complete classifier predictors with the over-2.5 Y/N label."""
    return _classification_frame(spark, root).select(
        *cleaning.MATCH_KEY, "away_div_change", "away_prev_position", "hs_l1", "hg_ravg_l1",
        "avg_over_odds", "ga_2_5")


def match_features(spark: SparkSession, root: str) -> DataFrame:
    """The wide modelling table."""
    m = _clean(spark, root)
    t = FeedTables(spark, root)
    return features.match_features(m, standings.league_table(m, t.divisions))


# ---- back-tests ---------------------------------------------------------

def h2h_signals(spark: SparkSession, root: str) -> DataFrame:
    """Head-to-head signals for thresh 3, matches 6, goals 4."""
    return backtest.h2h_signals(_clean_by_home_club(spark, root, backtest.MEETING_INPUT), **_rule())


def _rule() -> dict:
    r = backtest.DEFAULT_RULE
    return {"thresh": r["thresh"], "matches_window": r["matches"], "goals": r["goals"]}


def h2h_backtest_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Write the head-to-head bet ledger as CSV and return it."""
    out = run_folder(spark, "h2h_ledger")
    ledger = backtest.h2h_ledger(_clean_by_home_club(spark, root, backtest.MEETING_INPUT), **_rule())
    ledger.write.mode("overwrite").option("header", True).option("nullValue", "NA").csv(out)
    return (spark.read.schema(ledger.schema).option("header", True).option("nullValue", "NA")
            .csv(out))


def h2h_backtest_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the head-to-head ledger."""
    return backtest.ledger_summary(backtest.h2h_ledger(_clean_by_home_club(spark, root, backtest.MEETING_INPUT), **_rule()))


def h2h_parameter_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Head-to-head summaries over 96 rule settings."""
    return backtest.h2h_parameter_sweep(spark, _clean_by_home_club(spark, root, backtest.MEETING_INPUT))


def h2h_rule_significance(spark: SparkSession, root: str) -> DataFrame:
    """Chances that the rules of the parameter sweep did as well as they did by luck."""
    return backtest.h2h_rule_significance(spark, _clean(spark, root))


# ---- files and the results store ----------------------------------------

def ingest_season_files(spark: SparkSession, root: str) -> DataFrame:
    """Merge every landed line by column name with its file's fields, write it
    partitioned by season and file division, and return all columns read back."""
    t = FeedTables(spark, root)
    merged = feeds.ingest_season_files(t.lines, t.files)
    out = run_folder(spark, "ingest")
    merged.write.mode("overwrite").partitionBy("season", "file_div").parquet(out)
    back = spark.read.schema(merged.schema).option("basePath", out).parquet(out)
    return back.select(*merged.columns)


def kickoff_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Kick-off timestamp of every distinct line of a current file."""
    t = FeedTables(spark, root)
    return store.kickoff_timestamps(t.lines, t.files)


def _stored_database_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Database rows written once, so their random ids stay fixed."""
    t = FeedTables(spark, root)
    out = run_folder(spark, name)
    store.database_rows(t.lines, t.files).write.mode("overwrite").parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


def database_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every current-file line in the results database's seven-column form."""
    return _stored_database_rows(spark, root, "database_rows")


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows that would break each constraint of the results table."""
    return store.constraint_violations(_stored_database_rows(spark, root, "constraints"))


def database_load(spark: SparkSession, root: str) -> DataFrame:
    """Check, then append the shaped rows to the results table and read it back."""
    t = FeedTables(spark, root)
    rows = _stored_database_rows(spark, root, "database_load")
    out = run_folder(spark, "results_table")
    return store.load_into_store(spark, t.store, rows, f"{out}/football", f"{out}/rejected")


def database_merge(spark: SparkSession, root: str) -> DataFrame:
    """Bring the results database up to date: every match once, with its current score."""
    t = FeedTables(spark, root)
    return store.merge_into_database(spark, t.store, t.lines, t.files, run_folder(spark, "database_merge"))


def json_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the shaped rows as JSON lines and read them back."""
    rows = _stored_database_rows(spark, root, "json_export")
    out = run_folder(spark, "json_export")
    files.write_json_lines(rows, out)
    return files.read_json_lines(spark, out, rows.schema)


def store_duplicate_matches(spark: SparkSession, root: str) -> DataFrame:
    """Matches the results database holds more than once."""
    return store.store_duplicate_matches(FeedTables(spark, root).store)


def upsert_results_store(spark: SparkSession, root: str) -> DataFrame:
    """Merge every landed file into a keyed results store and return it."""
    t = FeedTables(spark, root)
    return store.upsert_results_store(spark, t.lines, t.files, run_folder(spark, "results_store"))


def results_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every state each match has had, with its span of time, and return the table."""
    t = FeedTables(spark, root)
    return store_table(history.results_history(t.lines, t.files), "results_history")


def store_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Classify every match as in the feed only, the database only, with a
    different score, or the same."""
    t = FeedTables(spark, root)
    results = store.merge_results(store.merge_candidates(t.lines, t.files))
    return store.store_reconcile(t.store, results)


def restated_scores(spark: SparkSession, root: str) -> DataFrame:
    """Matches whose score changed between an earlier and the current file version."""
    t = FeedTables(spark, root)
    return store.restated_scores(t.lines, t.files)


def merged_results_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write all clean matches as one CSV data set, one folder per season and
    division, and return it read back."""
    m = _clean(spark, root)
    out = run_folder(spark, "merged_results_csv")
    files.write_csv(m, out, partition_by=["season", "division"])
    return files.read_csv(spark, out, _partition_last(m.schema, ["season", "division"])) \
        .select(*cleaning.MATCH_KEY, "home_goals", "away_goals", "max_over_odds")


def _partition_last(schema, parts):
    from pyspark.sql.types import StructType
    fields = [f for f in schema.fields if f.name not in parts]
    fields += [f for p in parts for f in schema.fields if f.name == p]
    return StructType(fields)


def export_tables_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write league, home and away tables as CSV per season and division and
    return the league table read back."""
    t = FeedTables(spark, root)
    m = _clean_by_home_club(spark, root, [*cleaning.MATCH_KEY, "home_goals", "away_goals"])
    out = run_folder(spark, "tables_csv")
    league = standings.league_table(m, t.divisions)
    parts = ["season", "division"]
    files.write_csv(league, f"{out}/league", parts)
    files.write_csv(standings.home_table(m), f"{out}/home", parts)
    files.write_csv(standings.away_table(m), f"{out}/away", parts)
    back = files.read_csv(spark, f"{out}/league", _partition_last(league.schema, parts))
    return back.select("season", "division", "team", "played", "points", "final_position",
                       "div_change")


def snapshot_tables(spark: SparkSession, root: str) -> DataFrame:
    """Save clean matches, league table and features as typed tables, read
    each back and compare it with its source."""
    t = FeedTables(spark, root)
    m = _clean(spark, root)
    league = standings.league_table(m, t.divisions)
    tables = {"clean_matches": m, "league_table": league,
              "match_features": features.match_features(m, league)}
    return files.snapshot_tables(spark, tables, run_folder(spark, "snapshot"))


# ---- reports ------------------------------------------------------------

def count_rows_and_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Matches, pairings and clubs per season and division, and overall."""
    return reports.count_rows_and_pairs(_clean(spark, root, stored=False))


def distinct_teams_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate club counts per division and season."""
    return reports.distinct_teams_approx(_clean(spark, root, stored=False))


def latest_matches(spark: SparkSession, root: str) -> DataFrame:
    """Six latest matches of each division."""
    return reports.latest_matches(_clean(spark, root, stored=False))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the clean match table."""
    return reports.clean_null_profile(_clean(spark, root, stored=False))


def summary_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of goals, shots and odds over all clean matches."""
    from touchline.operators.profiling import summary_stats_approx as _ssa
    return _ssa(_clean(spark, root, stored=False), reports.APPROX_SUMMARY_COLUMNS)


def market_classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """AUC, sensitivity and specificity of the market's over-2.5 pick per season."""
    return reports.market_classification_metrics(_clean(spark, root))


# ---- screening and models -----------------------------------------------

def _pre_match(spark: SparkSession, root: str) -> DataFrame:
    """The pre-match features, stored once: both model frames are rows of this table,
    and the stored copy cuts the window and join lineage."""
    t = FeedTables(spark, root)
    m = _clean_by_home_club(spark, root, features.PRE_MATCH_INPUT)
    return store_table(features.pre_match_features(m, standings.league_table(m, t.divisions)), "pre_match")


def _regression_frame(spark: SparkSession, root: str) -> DataFrame:
    return features.regression_rows(_pre_match(spark, root))


def _classification_frame(spark: SparkSession, root: str) -> DataFrame:
    return features.classification_rows(_pre_match(spark, root))


def ordered_factor_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Linear and quadratic contrasts of the division-change columns."""
    return modeling.ordered_factor_encoding(_regression_frame(spark, root))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Centring and scaling statistics of the regression predictors."""
    return modeling.standardize_features(_regression_frame(spark, root))


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles, mean and range of every numeric regression column."""
    from touchline.operators.profiling import summary_stats as _ss
    return _ss(_regression_frame(spark, root), screening.NUMERIC_FRAME_COLUMNS)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations of the numeric regression columns."""
    return screening.correlation_matrix(_regression_frame(spark, root))


def correlated_features(spark: SparkSession, root: str) -> DataFrame:
    """Predictors flagged for correlating above 0.7 with another."""
    return screening.correlated_features(
        screening.correlation_matrix(_regression_frame(spark, root)))


def near_zero_variance(spark: SparkSession, root: str) -> DataFrame:
    """Constant or almost-constant regression predictors."""
    return screening.near_zero_variance(_regression_frame(spark, root),
                                        features.REGRESSION_PREDICTORS)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Share of over and under 2.5-goal matches among the classifier rows."""
    return reports.class_balance(_classification_frame(spark, root))


def split_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Stratified 70/30 split of the classifier rows, per class."""
    return modeling.split_by_class(_classification_frame(spark, root))


def split_by_quantile(spark: SparkSession, root: str) -> DataFrame:
    """70/30 split of the regression rows stratified on total-goal quartiles."""
    return modeling.split_by_quantile(_regression_frame(spark, root))


def repeated_folds(spark: SparkSession, root: str) -> DataFrame:
    """Fold sizes of three repeats of stratified ten-fold cross-validation."""
    return modeling.fold_report(_classification_frame(spark, root))


def _save(spark: SparkSession, model, name: str) -> str:
    path = f"{run_folder(spark, 'models')}/{name}"
    model.save(spark, path)
    return path


def elastic_net_goals(spark: SparkSession, root: str) -> DataFrame:
    """Tune, refit and save the penalized linear model of total goals."""
    data = modeling.regression_data(_regression_frame(spark, root))
    table, model = modeling.tuned_goal_model(data, "elastic_net")
    path = _save(spark, model, "elastic_net")
    coefs = [(f, float(b)) for f, b in zip(["intercept"] + model.features, model.beta)]
    spark.createDataFrame(coefs, "feature string, coefficient double") \
        .write.mode("overwrite").parquet(path + "_coefficients")
    return spark.createDataFrame(table, "penalty double, l1_share double, cv_rmse double, chosen boolean")


def boosted_goals(spark: SparkSession, root: str) -> DataFrame:
    """Tune, refit and save the linear-booster model of total goals."""
    data = modeling.regression_data(_regression_frame(spark, root))
    table, model = modeling.tuned_goal_model(data, "boosted")
    _save(spark, model, "boosted")
    return spark.createDataFrame(
        table, "rate double, rounds int, l2 double, l1 double, cv_rmse double, chosen boolean")


def spline_goals(spark: SparkSession, root: str) -> DataFrame:
    """Tune, refit and save the adaptive hinge regression of total goals."""
    data = modeling.regression_data(_regression_frame(spark, root))
    table, model = modeling.tuned_goal_model(data, "spline")
    path = _save(spark, model, "spline")
    spark.createDataFrame([(str(t), float(b)) for t, b in zip(model.terms, model.beta)],
                          "term string, coefficient double") \
        .write.mode("overwrite").parquet(path + "_terms")
    return spark.createDataFrame(table, "degree int, max_terms int, cv_rmse double, chosen boolean")


def over_goals_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Tune, refit and save the boosted-tree classifier of over 2.5 goals."""
    _, scores, model = modeling.tuned_classifier(_classification_frame(spark, root))
    _save(spark, model, "classifier")
    return spark.createDataFrame(scores, "rate double, depth int, min_child int, cv_auc double, "
                                         "cv_sensitivity double, cv_specificity double, chosen boolean")


def _goal_models(pre_match: DataFrame):
    """The regression rows and the three chosen goal models, tuned once for the same rows."""
    data = modeling.regression_data(features.regression_rows(pre_match))
    return data, [modeling.tuned_goal_model(data, name)[1] for name in ("elastic_net", "spline", "boosted")]


def regression_holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Held-out RMSE, MAE and R-squared of the three goal models and the mean."""
    data, models = _goal_models(_pre_match(spark, root))
    mean = float(data.total[0, -1] / data.total[0, 0])
    frames = [modeling.regression_metrics(m.score(data.test)).select(F.lit(m.name).alias("model"), "*")
              for m in models]
    base = (modeling.regression_metrics(data.test.withColumn("prediction", F.lit(mean)))
            .select(F.lit("mean").alias("model"), "rows", "rmse", "mae",
                    F.lit(None).cast("double").alias("rsq")))
    out = frames[0]
    for f in frames[1:] + [base]:
        out = out.unionByName(f)
    return out


def _value_bet_model(spark: SparkSession, root: str):
    data = modeling.classifier_input(_classification_frame(spark, root))
    model = modeling.fit_classifier(data.where("is_train"))
    return data, model


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance (0-100) of every predictor in each fitted model."""
    from touchline.operators.least_squares import moments
    pre_match = _pre_match(spark, root)
    data, models = _goal_models(pre_match)
    sd = moments(data.total).sd
    rows = []
    for m in models:
        if m.name == "spline":
            raw = m.params["importance"]
        else:
            raw = modeling.linear_importance(m, sd)
        for f, v in zip(m.features, modeling.scale_importance(raw)):
            rows.append((m.name, f, v, v >= 20.0))
    _, _, classifier = modeling.tuned_classifier(features.classification_rows(pre_match))
    for f, v in zip(classifier.features, modeling.scale_importance(classifier.gain.tolist())):
        rows.append(("classifier", f, v, v >= 10.0))
    return spark.createDataFrame(rows, "model string, feature string, importance double, top boolean")


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save each model, load it back and compare predictions on test rows."""
    from touchline.operators.boosted_trees import BoostedTrees
    from touchline.operators.term_models import TermModel
    pre_match = _pre_match(spark, root)
    data, models = _goal_models(pre_match)
    out = []
    for m in models:
        path = _save(spark, m, m.name)
        back = TermModel.load(spark, path)
        cmp = data.test.select((m.prediction() - back.prediction()).alias("d"))
        r = cmp.agg(F.count(F.lit(1)).alias("n"), F.max(F.abs("d")).alias("mx")).first()
        out.append((m.name, int(r["n"]), float(r["mx"] or 0.0)))
    rows, _, classifier = modeling.tuned_classifier(features.classification_rows(pre_match))
    back = BoostedTrees.load(spark, _save(spark, classifier, "classifier"))
    both = back.with_probability(classifier.with_probability(rows.where(~F.col("is_train")), "first"), "second")
    r = both.agg(F.count(F.lit(1)).alias("n"), F.max(F.abs(F.col("first") - F.col("second"))).alias("mx")).first()
    out.append(("classifier", int(r["n"]), float(r["mx"] or 0.0)))
    return spark.createDataFrame(out, "model string, rows bigint, max_abs_diff double")


def model_report(spark: SparkSession, root: str) -> DataFrame:
    """Chosen parameters and training means of the predictors of each model."""
    pre_match = _pre_match(spark, root)
    data, models = _goal_models(pre_match)
    rows = []
    for m in models:
        params = {k: v for k, v in m.params.items() if k != "importance"}
        text = ";".join(f"{k}={params[k]}" for k in sorted(params))
        for f, mean in zip(m.features, m.train_means):
            rows.append((m.name, f, text, float(mean)))
    cdata, _, classifier = modeling.tuned_classifier(features.classification_rows(pre_match))
    means = cdata.where("is_train").agg(*[F.avg(c).alias(c) for c in modeling.CLASSIFIER_FEATURES]).first()
    text = ";".join(f"{k}={v}" for k, v in sorted(classifier.params.items()))
    for f in modeling.CLASSIFIER_FEATURES:
        rows.append(("classifier", f, text, float(means[f])))
    return spark.createDataFrame(rows, "model string, feature string, params string, train_mean double")


def _scored_value_bets(spark: SparkSession, root: str):
    data, model = _value_bet_model(spark, root)
    out = run_folder(spark, "value_bets")
    model.write().overwrite().save(f"{out}/classifier")
    scored = modeling.value_bet_scores(model, data.where(~F.col("is_train")))
    scored.write.mode("overwrite").parquet(f"{out}/scored")
    return spark.read.parquet(f"{out}/scored")


def value_bet_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Train the over-2.5 classifier, bet where it beats the market, summarize."""
    return modeling.value_bet_summary(_scored_value_bets(spark, root))


def scored_matches(spark: SparkSession, root: str) -> DataFrame:
    """Held-out matches with market and model probabilities and picks."""
    return _scored_value_bets(spark, root).drop("avg_over_odds")


# ---- the whole chain ----------------------------------------------------

def refresh_all_outputs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the chain from landed files to tables, features, back-tests,
    models and the database load, one stored stage at a time.

    Each stage writes its table under ``out_dir`` and later stages read the
    stored tables, so lineage stays short. A stage whose output is complete
    (Spark's success marker is present) is skipped, so running again with
    the same ``out_dir`` after a stop resumes at the first unfinished stage.
    Returns one row per stage: rows stored and whether it ran or was reused.
    """
    out = out_dir or run_folder(spark, "refresh")
    t = FeedTables(spark, root)
    report = []

    def kept(name: str, build) -> tuple[DataFrame, str]:
        path, status = f"{out}/{name}", "reused"
        if not files.path_exists(spark, f"{path}/_SUCCESS"):
            build().write.mode("overwrite").parquet(path)
            status = "ran"
        return spark.read.parquet(path), status

    def stage(name: str, build) -> DataFrame:
        df, status = kept(name, build)
        report.append((name, df.count(), status))
        return df

    def pre_match() -> DataFrame:
        """Both model frames are rows of this table."""
        return kept("pre_match", lambda: features.pre_match_features(clean, league))[0]

    clean = stage("clean_matches", lambda: cleaning.clean_matches(t.lines, t.files))
    stage("quarantine", lambda: cleaning.quarantine_bad_lines(t.lines, t.files))
    league = stage("league_table", lambda: standings.league_table(clean, t.divisions))
    stage("home_table", lambda: standings.home_table(clean))
    stage("away_table", lambda: standings.away_table(clean))
    stage("match_features", lambda: features.match_features(clean, league))
    ledger = stage("h2h_ledger", lambda: backtest.h2h_ledger(clean, **_rule()))
    stage("h2h_summary", lambda: backtest.ledger_summary(ledger))
    frame = stage("regression_frame", lambda: features.regression_rows(pre_match()))

    def models() -> DataFrame:
        data = modeling.regression_data(frame)
        rows = []
        for tune in (modeling.tune_elastic_net, modeling.tune_splines, modeling.tune_boosted):
            table, model = tune(data)
            model.save(spark, f"{out}/models/{model.name}")
            best = [r for r in table if r[-1]][0]
            rows.append((model.name, float(best[-2]), model.to_json()))
        return spark.createDataFrame(rows, "model string, cv_rmse double, definition string")

    stage("goal_models", models)
    cls_frame = stage("classification_frame",
                      lambda: features.classification_rows(pre_match()))

    def value_bets() -> DataFrame:
        data = modeling.classifier_input(cls_frame)
        model = modeling.fit_classifier(data.where("is_train"))
        model.write().overwrite().save(f"{out}/models/classifier")
        return modeling.value_bet_scores(model, data.where(~F.col("is_train")))

    scored = stage("value_bet_scores", value_bets)
    stage("value_bet_summary", lambda: modeling.value_bet_summary(scored))
    rows = stage("database_rows", lambda: store.database_rows(t.lines, t.files))

    def load() -> DataFrame:
        return store.load_into_store(spark, t.store, rows, f"{out}/results_table",
                                     f"{out}/rejected_rows")

    stage("database_load", load)
    return spark.createDataFrame(report, "stage string, rows bigint, status string")

"""Goal models and the over-2.5 classifier: frames, splits, tuning, scoring.

Regression models of total goals are tuned by 3 repeats of 10-fold
cross-validation on the training rows. The linear and the boosted one follow
from Gram matrices, which one Spark pass sums per fold (``fold_grams``): every
candidate of every fold is fitted and scored from those small matrices. The
spline chooses its terms anew for each fold, one task for each. The over-2.5 classifier is tuned over gradient-boosted trees, one task
for each candidate and fold; the value-bet back-test trains Spark MLlib's
trees with fixed settings.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import (
    DIV_CHANGE_LEVELS, LINEAR_CONTRAST, QUADRATIC_CONTRAST, contrast, implied_probability, yes_no)
from touchline.operators.boosted_trees import BoostedTrees, binned, cut_points, fit_trees, ranked_auc
from touchline.operators.gram import fold_grams, split_grams, sse
from touchline.operators.hinges import choose_terms, held_out_errors, pruned, solved
from touchline.operators.least_squares import elastic_net, linear_booster, moments, to_original_scale
from touchline.operators.profiling import binary_auc, exact_quantiles
from touchline.operators.ranking import hash_order
from touchline.operators.sampling import quantile_bins, repeated_folds, stratified_split
from touchline.operators.term_models import TermModel, linear_terms
from touchline.plans.cleaning import MATCH_KEY
from touchline.plans.fitted import tuned
from touchline.session import stored

NUMERIC_PREDICTORS = [
    "home_prev_position", "away_prev_position", "hs_l1", "hsa_l1", "as_l1", "asa_l1",
    "hg_ravg_l1", "hga_ravg_l1", "hs_ravg_l1", "hsa_ravg_l1",
    "ag_ravg_l1", "aga_ravg_l1", "as_ravg_l1", "asa_ravg_l1", "avg_over_odds"]
CONTRAST_COLUMNS = ["home_div_change_lin", "home_div_change_quad",
                    "away_div_change_lin", "away_div_change_quad"]
REGRESSION_FEATURES = CONTRAST_COLUMNS + NUMERIC_PREDICTORS
CLASSIFIER_FEATURES = ["away_div_change_lin", "away_div_change_quad"] + \
    [c for c in NUMERIC_PREDICTORS if c != "home_prev_position"]

SEED = 1234
TRAIN_SHARE = 0.7
FOLDS = 10
REPEATS = 3
FOLD_COLS = [f"fold_{r}" for r in range(1, REPEATS + 1)]

# Candidate grids of the three goal models and the classifier.
ELASTIC_NET_GRID = [(lam, round(0.1 * k, 1)) for lam in (0.0, 0.5, 1.0) for k in range(1, 11)]
BOOSTED_GRID = [(rate, rounds, l2, l1) for rate in (0.01, 0.001, 0.0001) for rounds in (100, 150)
                for l2 in (1.0, 50.0, 100.0) for l1 in (0.0, 1.0)]
SPLINE_GRID = [(degree, terms) for degree in (1, 2) for terms in range(2, 21)]
# Rows that candidates of the spline and the classifier are compared on, and rows that the chosen one learns from.
SEARCH_ROWS = 10_000
FIT_ROWS = 500_000
CLASSIFIER_GRID = [(rate, depth, child) for rate in (0.01, 0.1) for depth in (4, 5, 6)
                   for child in (2, 3, 4)]

# ---- frames, encodings and splits ---------------------------------------

def contrast_columns() -> list:
    cols = []
    for side in ("home", "away"):
        c = f"{side}_div_change"
        cols.append(contrast(c, DIV_CHANGE_LEVELS, LINEAR_CONTRAST).alias(f"{c}_lin"))
        cols.append(contrast(c, DIV_CHANGE_LEVELS, QUADRATIC_CONTRAST).alias(f"{c}_quad"))
    return cols


def ordered_factor_encoding(frame: DataFrame) -> DataFrame:
    """Linear and quadratic contrasts of both division-change columns."""
    return frame.select(*MATCH_KEY, *contrast_columns())


def encode(frame: DataFrame) -> DataFrame:
    """The regression frame with contrast columns added."""
    cols = []
    for side in ("home", "away"):
        c = f"{side}_div_change"
        if c in frame.columns:
            cols.append(contrast(c, DIV_CHANGE_LEVELS, LINEAR_CONTRAST).alias(f"{c}_lin"))
            cols.append(contrast(c, DIV_CHANGE_LEVELS, QUADRATIC_CONTRAST).alias(f"{c}_quad"))
    return frame.select("*", *cols)


def standardize_features(frame: DataFrame) -> DataFrame:
    """Mean and sample sd of each numeric predictor and contrast column, and
    the mean and sd of the standardized values (0 and 1; null when sd is 0).

    Two aggregation passes; only the per-column statistics reach the driver.
    """
    enc = encode(frame)
    cols = REGRESSION_FEATURES
    stats = enc.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                    *[F.stddev_samp(c).alias(f"s_{i}") for i, c in enumerate(cols)]).first()
    z = [F.when(F.lit(stats[f"s_{i}"] or 0.0) > 0,
                (F.col(c) - F.lit(stats[f"m_{i}"])) / F.lit(stats[f"s_{i}"] or 1.0)).alias(c)
         for i, c in enumerate(cols)]
    zs = enc.select(*z).agg(*[F.avg(c).alias(f"zm_{i}") for i, c in enumerate(cols)],
                            *[F.stddev_samp(c).alias(f"zs_{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', m_{i}, s_{i}, zm_{i}, zs_{i}" for i, c in enumerate(cols))
    both = zs.select("*", *[F.lit(stats[f"m_{i}"]).cast("double").alias(f"m_{i}")
                            for i in range(len(cols))],
                     *[F.lit(stats[f"s_{i}"]).cast("double").alias(f"s_{i}")
                       for i in range(len(cols))])
    return both.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, mean, sd, z_mean, z_sd)")


def quantile_breaks(frame: DataFrame, col: str = "total_goals") -> list[float]:
    """Distinct 0, 25, 50, 75 and 100% quantiles (five numbers at most)."""
    q = exact_quantiles(frame, [col], [0.0, 0.25, 0.5, 0.75, 1.0]).collect()
    return sorted({float(r["value"]) for r in q})


def split_regression_frame(frame: DataFrame, p: float = TRAIN_SHARE, seed: int = SEED):
    """Add ``bin`` (quartile bin of total goals) and ``is_train``."""
    breaks = quantile_breaks(frame)
    binned = frame.withColumn("bin", quantile_bins("total_goals", breaks))
    return stratified_split(binned, "bin", MATCH_KEY, p, seed), breaks


def split_by_quantile(frame: DataFrame, p: float = TRAIN_SHARE, seed: int = SEED) -> DataFrame:
    """Rows, training rows and test rows per quartile bin of total goals."""
    split, breaks = split_regression_frame(frame, p, seed)
    spark = frame.sparkSession
    bins = spark.createDataFrame(
        [(i, float(breaks[i]), float(breaks[i + 1])) for i in range(len(breaks) - 1)]
        or [(0, breaks[0], breaks[0])], "bin int, lower double, upper double")
    counts = split.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_if("is_train").alias("train_rows"))
    return (bins.join(counts, "bin", "left")
            .select("lower", "upper", F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.coalesce("train_rows", F.lit(0)).alias("train_rows"),
                    (F.coalesce("rows", F.lit(0)) - F.coalesce("train_rows", F.lit(0)))
                    .alias("test_rows")))


def split_classification_frame(frame: DataFrame, p: float = TRAIN_SHARE,
                               seed: int = SEED) -> DataFrame:
    return stratified_split(frame, "ga_2_5", MATCH_KEY, p, seed)


def split_by_class(frame: DataFrame, p: float = TRAIN_SHARE, seed: int = SEED) -> DataFrame:
    """Rows, training rows and test rows per class."""
    s = split_classification_frame(frame, p, seed)
    return (s.groupBy("ga_2_5").agg(F.count(F.lit(1)).alias("rows"),
                                    F.count_if("is_train").alias("train_rows"))
            .withColumn("test_rows", F.col("rows") - F.col("train_rows")))


def fold_report(frame: DataFrame, k: int = FOLDS, repeats: int = REPEATS,
                seed: int = SEED) -> DataFrame:
    """Per repeat and class: rows and the smallest and largest fold sizes."""
    train = split_classification_frame(frame.select("ga_2_5", *MATCH_KEY), seed=seed).where("is_train")
    folded = repeated_folds(train, "ga_2_5", MATCH_KEY, k, repeats, seed)
    long = folded.select("ga_2_5", F.explode(F.array(*[
        F.struct(F.lit(r).alias("repeat"), F.col(f"fold_{r}").alias("fold"))
        for r in range(1, repeats + 1)])).alias("a")).select("ga_2_5", "a.repeat", "a.fold")
    sizes = long.groupBy("repeat", "ga_2_5", "fold").agg(F.count(F.lit(1)).alias("n"))
    per = sizes.groupBy("repeat", "ga_2_5").agg(
        F.sum("n").alias("rows"), F.min("n").alias("min_n"), F.max("n").alias("max_n"),
        F.count(F.lit(1)).alias("used"))
    return per.select(F.col("repeat").cast("int"), "ga_2_5", "rows",
                      F.when(F.col("used") < k, F.lit(0)).otherwise(F.col("min_n"))
                      .cast("bigint").alias("min_fold_rows"),
                      F.col("max_n").cast("bigint").alias("max_fold_rows"),
                      F.lit(k).cast("int").alias("folds"))


# ---- regression tuning --------------------------------------------------

def _drawn(train: DataFrame, most: int) -> DataFrame:
    """All rows, or about ``most`` of them, chosen by a hash of the match."""
    count = train.count()
    if count <= most:
        return train
    return train.where(F.pmod(hash_order(SEED + 1, MATCH_KEY), F.lit(1_000_000)) < int(1_000_000 * most / count))


def _folded(split: DataFrame, stratum: str, seed: int = SEED) -> DataFrame:
    """Split rows, stored once, with the folds of the training rows."""
    # Test rows are dealt out as a stratum of their own and lose their folds again.
    rows = repeated_folds(split.withColumn("__stratum", F.when(F.col("is_train"), F.col(stratum))), "__stratum",
                          MATCH_KEY, FOLDS, REPEATS, seed)
    return stored(rows.withColumns({f: F.when(F.col("is_train"), F.col(f)) for f in FOLD_COLS}).drop("__stratum"), "folds")


@dataclass
class RegressionData:
    """Encoded, split and folded regression rows with their fold Grams."""

    frame: DataFrame          # all rows, with is_train and fold columns
    train: DataFrame
    test: DataFrame
    grams: np.ndarray         # (repeats, folds, q, q) of [1, features, y]
    total: np.ndarray         # Gram of all training rows


def regression_data(frame: DataFrame, seed: int = SEED) -> RegressionData:
    """Encode, split and fold the regression frame and sum its fold Grams.

    ``frame`` is a stored table. The split and folded rows are stored in the shared
    checkpoint folder too: tuning reads them many times, and the stored copy keeps
    each plan short and survives lost executors.
    """
    split = _folded(split_regression_frame(encode(frame), seed=seed)[0], "bin", seed)
    train = split.where("is_train")
    grams = fold_grams(train, REGRESSION_FEATURES, "total_goals", FOLD_COLS, FOLDS)
    return RegressionData(split, train, split.where(~F.col("is_train")), grams,
                          grams[0].sum(axis=0))


def _rmse(gram: np.ndarray, beta: np.ndarray) -> float:
    n = gram[0, 0]
    return math.sqrt(max(sse(gram, beta), 0.0) / n) if n > 0 else float("nan")


def _elastic_beta(gram: np.ndarray, lam: float, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    m = moments(gram)
    if lam == 0.0:
        live = m.sd > 0
        b = np.zeros(len(m.cov_y))
        if live.any():
            b[live] = np.linalg.lstsq(m.cov[np.ix_(live, live)], m.cov_y[live], rcond=None)[0]
    else:
        b = elastic_net(m, lam, alpha)
    return to_original_scale(m, b), b


def tune_elastic_net(data: RegressionData, grid=ELASTIC_NET_GRID):
    """Cross-validated RMSE of every (penalty, L1 share) candidate, and the
    chosen model refitted on all training rows."""
    tr, va = split_grams(data.grams)
    scores = []
    for lam, alpha in grid:
        if lam == 0.0:
            # Without a penalty the L1 share has no effect; fit once per fold.
            key = ("ols",)
        else:
            key = (lam, alpha)
        scores.append((key, lam, alpha))
    cache: dict = {}
    rows = []
    for key, lam, alpha in scores:
        if key not in cache:
            cache[key] = float(np.mean([_rmse(va[r, f], _elastic_beta(tr[r, f], lam, alpha)[0])
                                        for r in range(tr.shape[0]) for f in range(tr.shape[1])]))
        rows.append((lam, alpha, cache[key]))
    best = min(rows, key=lambda t: (t[2], t[0], t[1]))
    beta, _ = _elastic_beta(data.total, best[0], best[1])
    model = TermModel("elastic_net", REGRESSION_FEATURES, linear_terms(len(REGRESSION_FEATURES)),
                      [float(b) for b in beta], {"penalty": best[0], "l1_share": best[1]},
                      list(moments(data.total).mean))
    table = [(lam, alpha, cv, (lam, alpha) == (best[0], best[1])) for lam, alpha, cv in rows]
    return table, model


def tune_boosted(data: RegressionData, grid=BOOSTED_GRID):
    """Cross-validated RMSE of every linear-booster candidate, and the chosen
    model refitted on all training rows."""
    tr, va = split_grams(data.grams)
    rates = np.array([g[0] for g in grid])
    rounds = np.array([g[1] for g in grid])
    l2 = np.array([g[2] for g in grid])
    l1 = np.array([g[3] for g in grid])
    err = np.zeros((len(grid), tr.shape[0] * tr.shape[1]))
    k = 0
    for r in range(tr.shape[0]):
        for f in range(tr.shape[1]):
            m = moments(tr[r, f])
            w, bias = linear_booster(m, rates, rounds, l2, l1)
            for c in range(len(grid)):
                err[c, k] = _rmse(va[r, f], to_original_scale(m, w[c], bias[c]))
            k += 1
    cv = err.mean(axis=1)
    best = int(np.nanargmin(cv))
    m = moments(data.total)
    w, bias = linear_booster(m, rates[[best]], rounds[[best]], l2[[best]], l1[[best]])
    beta = to_original_scale(m, w[0], bias[0])
    rate, rnd, lam, alp = grid[best]
    model = TermModel("boosted", REGRESSION_FEATURES, linear_terms(len(REGRESSION_FEATURES)),
                      [float(b) for b in beta],
                      {"rate": rate, "rounds": rnd, "l2": lam, "l1": alp}, list(m.mean))
    table = [(g[0], g[1], g[2], g[3], float(cv[i]), i == best) for i, g in enumerate(grid)]
    return table, model


def tune_splines(data: RegressionData, grid=SPLINE_GRID, search_rows: int = SEARCH_ROWS,
                 fit_rows: int = FIT_ROWS) -> tuple[list, TermModel]:
    """Adaptive hinge regression, tuned over the degree and the number of terms.

    Each degree is fitted once for each repeat and fold, on the other folds' rows, in a
    task of its own; terms and knots are chosen anew each time, and pruning gives the
    models of all sizes. These fits share a sample of about ``search_rows`` rows. The
    chosen model takes its terms from about ``fit_rows`` rows and its coefficients from
    all. It never has more terms than its candidate allows.
    """
    spark, width = data.train.sparkSession, len(REGRESSION_FEATURES)
    columns = [F.col(c).cast("double") for c in [*REGRESSION_FEATURES, "total_goals", *FOLD_COLS]]
    sample = _drawn(data.train, search_rows).sortWithinPartitions(*MATCH_KEY).select(*columns).toPandas().to_numpy()
    degrees = sorted({d for d, _ in grid})
    sizes = sorted({t for _, t in grid})

    def score(frames):
        for frame in frames:
            out = []
            for number in frame["id"]:
                place, held = divmod(int(number), REPEATS * FOLDS)
                repeat, fold = divmod(held, FOLDS)
                test = sample[:, width + 1 + repeat] == fold + 1
                if test.all() or not test.any():
                    continue
                errors = held_out_errors(sample[:, :width], sample[:, width], test, degrees[place], sizes)
                out += [(degrees[place], size, error) for size, error in zip(sizes, errors)]
            yield pd.DataFrame(out, columns=["degree", "max_terms", "rmse"])

    fits = len(degrees) * REPEATS * FOLDS
    scores = {(r["degree"], r["max_terms"]): r["rmse"] for r in
              spark.range(0, fits, 1, fits).mapInPandas(score, "degree int, max_terms int, rmse double")
              .groupBy("degree", "max_terms").agg(F.avg("rmse").alias("rmse")).collect()}
    degree, most = min(grid, key=lambda c: (scores.get(c, math.inf), c))

    def choose(frames):
        rows = pd.concat(list(frames)).to_numpy()
        terms = choose_terms(rows[:, :width], rows[:, width], degree, 2 * most)
        yield pd.DataFrame({"terms": [json.dumps(terms)]})

    text = (_drawn(data.train, fit_rows).repartition(1).sortWithinPartitions(*MATCH_KEY)
            .select(*columns[:width + 1]).mapInPandas(choose, "terms string").first()["terms"])
    terms = [tuple((int(j), kind, float(knot)) for j, kind, knot in term) for term in json.loads(text)]
    total = data.total
    if len(terms) > 1:
        total = fold_grams(data.train, REGRESSION_FEATURES, "total_goals", FOLD_COLS, FOLDS, terms=terms[1:])[0].sum(axis=0)
    else:
        total = total[np.ix_([0, -1], [0, -1])]
    sets = pruned(total)
    kept = sets.get(most, list(range(len(terms))))
    beta, lost = solved(total, kept)
    importance = [0.0] * width
    for column, loss in zip(kept, lost):
        for j in {factor[0] for factor in terms[column]}:
            importance[j] += float(loss)
    model = TermModel("spline", REGRESSION_FEATURES, [terms[c] for c in kept], beta.tolist(),
                      {"degree": degree, "max_terms": most, "importance": importance}, list(moments(data.total).mean))
    return [(d, t, scores.get((d, t)), (d, t) == (degree, most)) for d, t in grid], model


def tuned_goal_model(data: RegressionData, name: str) -> tuple[list, TermModel]:
    """The candidates' scores and the chosen model of ``elastic_net``, ``spline`` or
    ``boosted``; tuned once for the same training rows."""
    tune, grid = {"elastic_net": (tune_elastic_net, ELASTIC_NET_GRID), "spline": (tune_splines, SPLINE_GRID),
                  "boosted": (tune_boosted, BOOSTED_GRID)}[name]
    return tuned(data.train, name, grid, lambda: tune(data), TermModel.from_json)


def regression_metrics(scored: DataFrame, label: str = "total_goals",
                       pred: str = "prediction") -> DataFrame:
    """Rows, RMSE, MAE and squared correlation of predictions and labels.

    The squared correlation is null when either side is constant (its
    variance is zero), as a correlation is undefined there.
    """
    e = F.col(pred) - F.col(label)
    p, y = F.col(pred).cast("double"), F.col(label).cast("double")
    cov = F.covar_pop(p, y)
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(e * e)).alias("rmse"),
                      F.avg(F.abs(e)).alias("mae"),
                      F.try_divide(cov * cov, F.var_pop(p) * F.var_pop(y)).alias("rsq"))


def linear_importance(model: TermModel, sd: np.ndarray) -> list[float]:
    """Absolute standardized coefficients of a linear model, per predictor."""
    return [abs(model.beta[j + 1]) * float(sd[j]) for j in range(len(model.features))]


def scale_importance(values: list[float]) -> list[float]:
    """Min-max scale to 0..100 (all equal gives 100 for every predictor)."""
    lo, hi = min(values), max(values)
    if hi - lo <= 0:
        return [100.0 for _ in values]
    return [100.0 * (v - lo) / (hi - lo) for v in values]


# ---- classifier ---------------------------------------------------------

CLASSIFIER_PARAMS = {"rate": 0.1, "depth": 4, "min_child": 2, "rounds": 100}


def classifier_pipeline(rate: float, depth: int, min_child: int, rounds: int, seed: int = SEED):
    """Assembler plus gradient-boosted trees on the classifier features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    assembler = VectorAssembler(inputCols=CLASSIFIER_FEATURES, outputCol="features",
                                handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", stepSize=rate,
                        maxDepth=depth, minInstancesPerNode=min_child, maxIter=rounds,
                        featureSubsetStrategy="0.75", subsamplingRate=1.0, seed=seed)
    return Pipeline(stages=[assembler, gbt])


def classifier_input(frame: DataFrame) -> DataFrame:
    """Encoded classifier rows with ``is_train`` and a 0/1 ``label``, stored
    so that training and scoring read the same split. ``frame`` is a stored table."""
    return stored(_labelled(frame), "classifier_rows")


def _labelled(frame: DataFrame) -> DataFrame:
    return split_classification_frame(encode(frame)).withColumn("label", (F.col("ga_2_5") == "Y").cast("double"))


def probability_of_over(scored: DataFrame) -> F.Column:
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(scored["probability"])[1]


def value_bet_scores(model, test: DataFrame) -> DataFrame:
    """Held-out rows with market and model probabilities and picks."""
    scored = model.transform(test)
    pred = F.bround(probability_of_over(scored), 2)
    implied = implied_probability("avg_over_odds")
    return scored.select(
        *MATCH_KEY, implied.alias("implied_prob"), yes_no(implied > 0.5).alias("market_pick"),
        pred.alias("pred_prob"), yes_no(pred > 0.5).alias("pred_label"),
        F.col("label").alias("actual"), "avg_over_odds")


def value_bet_summary(scored: DataFrame) -> DataFrame:
    """Bet one unit on the over where the model's probability beats the
    market's; report bets, wins, money and ROI, plus the model's AUC."""
    bets = scored.where(F.col("pred_prob") > F.col("implied_prob"))
    won = F.col("actual") == 1.0
    agg = bets.agg(
        F.count(F.lit(1)).alias("bets"), F.count_if(won).alias("overs"),
        F.sum(F.when(won, F.col("avg_over_odds").cast("decimal(20,4)"))).alias("ret_x"))
    returns = F.bround(F.coalesce("ret_x", F.lit(0)), 2)
    profit = returns - F.col("bets")
    auc = binary_auc(scored.withColumn("pos", won), "pred_prob", "pos").first()["auc"]
    return agg.select(
        "bets", "overs", (F.col("bets") - F.col("overs")).alias("unders"),
        F.bround(F.try_divide(F.col("overs").cast("decimal(24,6)"), F.col("bets").cast("decimal(24,6)")), 2)
        .cast("double").alias("win_rate"),
        returns.cast("double").alias("returns"), F.bround(profit, 2).cast("double").alias("profit"),
        F.bround(F.try_divide(profit, F.col("bets").cast("decimal(24,6)")), 3).cast("double").alias("roi"),
        F.lit(auc).cast("double").alias("auc"))


def fit_classifier(train: DataFrame, params: dict = CLASSIFIER_PARAMS):
    return classifier_pipeline(params["rate"], params["depth"], params["min_child"],
                               params["rounds"]).fit(train)


def tune_classifier(train: DataFrame, grid=CLASSIFIER_GRID, rounds: int = 200, search_rows: int = SEARCH_ROWS,
                    fit_rows: int = FIT_ROWS) -> tuple[list, BoostedTrees]:
    """Cross-validated AUC, sensitivity and specificity of every classifier candidate,
    and the chosen one refitted.

    ``train`` holds the classifier's predictors, ``label`` and the fold columns. Each
    candidate is fitted once for each repeat and fold, on the other folds' rows. All
    these fits are tasks of one Spark job. They share a sample of about ``search_rows``
    rows; the chosen candidate learns from about ``fit_rows``. Smaller tables are used
    whole.
    """
    spark = train.sparkSession
    columns = [F.col(c).cast("double") for c in [*CLASSIFIER_FEATURES, "label", *FOLD_COLS]]
    sample = _drawn(train, search_rows).sortWithinPartitions(*MATCH_KEY).select(*columns).toPandas().to_numpy()
    width = len(CLASSIFIER_FEATURES)

    def score(frames):
        values, label, folds = sample[:, :width], sample[:, width], sample[:, width + 1:]
        for frame in frames:
            out = []
            for number in frame["id"]:
                candidate, held = divmod(int(number), REPEATS * FOLDS)
                repeat, fold = divmod(held, FOLDS)
                test = folds[:, repeat] == fold + 1
                if test.all() or not test.any():
                    continue
                cuts = cut_points(values[~test])
                rate, depth, child = grid[candidate]
                model = fit_trees(binned(values[~test], cuts), label[~test], CLASSIFIER_FEATURES, cuts,
                                  rate, depth, child, rounds, seed=SEED + held)
                margins, yes = model.margins(binned(values[test], cuts)), label[test] > 0
                rates = [float(hit.mean()) if len(hit) else None for hit in (margins[yes] > 0, margins[~yes] <= 0)]
                auc = ranked_auc(margins, yes)
                out.append((candidate, None if math.isnan(auc) else auc, *rates))
            yield pd.DataFrame(out, columns=["candidate", "auc", "sensitivity", "specificity"])

    fits = len(grid) * REPEATS * FOLDS
    scores = {r["candidate"]: r for r in
              spark.range(0, fits, 1, max(fits // 4, 1))
              .mapInPandas(score, "candidate int, auc double, sensitivity double, specificity double")
              .groupBy("candidate").agg(*[F.avg(c).alias(c) for c in ("auc", "sensitivity", "specificity")]).collect()}
    best = max(range(len(grid)), key=lambda c: (scores[c]["auc"] or 0.0 if c in scores else 0.0, -c))

    def refit(frames):
        rows = pd.concat(list(frames)).to_numpy()
        cuts = cut_points(rows[:, :width])
        rate, depth, child = grid[best]
        yield pd.DataFrame({"model": [fit_trees(binned(rows[:, :width], cuts), rows[:, width], CLASSIFIER_FEATURES,
                                                cuts, rate, depth, child, rounds, seed=SEED).to_json()]})

    text = (_drawn(train, fit_rows).repartition(1).sortWithinPartitions(*MATCH_KEY)
            .select(*columns[:width + 1]).mapInPandas(refit, "model string").first()["model"])
    table = [(*candidate, *([scores[c][k] for k in ("auc", "sensitivity", "specificity")] if c in scores else [None] * 3),
              c == best) for c, candidate in enumerate(grid)]
    return table, BoostedTrees.from_json(text)


def tuned_classifier(frame: DataFrame) -> tuple[DataFrame, list, BoostedTrees]:
    """The classifier's rows with ``is_train``, the candidates' scores and the chosen
    classifier; tuned once for the same rows."""
    data = _folded(_labelled(frame), "ga_2_5")
    train = data.where("is_train")
    scores, model = tuned(train, "classifier", CLASSIFIER_GRID, lambda: tune_classifier(train), BoostedTrees.from_json)
    return data, scores, model

"""Regression on a weekly profile: labelled examples, a deterministic split, regression
trees with a categorical weekday, exact least squares and gradient-descent least squares.

The profile of one cell has at most 10,080 rows (minutes x weekdays) however
long the history is. Linear models are fitted from sufficient statistics
(sums of products), computed by one Spark aggregate; the gradient-descent
iterations then run inside a single SQL ``aggregate`` over those few numbers,
so no rows ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.session import materialize

WEEKDAY_META = {"ml_attr": {"type": "nominal", "num_vals": 7, "name": "weekday"}}


def labelled_profile(profile: DataFrame) -> DataFrame:
    """Features [minute_of_day, weekday] as doubles, in that order, and the count as label."""
    return profile.select(
        "minute_of_day", "weekday",
        F.array(F.col("minute_of_day").cast("double"), F.col("weekday").cast("double")).alias("features"),
        F.col("n").cast("double").alias("label"),
    )


def split_bucket(columns: list[str], seed: int = 42):
    """0 to 99 from the first 8 hex digits of the md5 of '<seed>:<column>:<column>...'."""
    text = F.concat_ws(":", F.lit(str(seed)), *(F.col(c).cast("string") for c in columns))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") % 100


def split_side(seed: int = 42, train_percent: int = 80):
    """'train' or 'test' from the bucket of minute and weekday."""
    return F.when(split_bucket(["minute_of_day", "weekday"], seed) < train_percent, F.lit("train")).otherwise(F.lit("test"))


def profile_split(profile: DataFrame, seed: int = 42) -> DataFrame:
    """Deterministic, disjoint 80/20 split of profile rows, independent of partitioning and order."""
    return profile.select("minute_of_day", "weekday", "n", split_side(seed).alias("side"))


def _ml_frame(split: DataFrame) -> DataFrame:
    weekday = F.col("weekday").cast("double").alias("weekday_cat", metadata=WEEKDAY_META)
    df = split.select("minute_of_day", "weekday", "side",
                      F.col("minute_of_day").cast("double").alias("minute_num"), weekday,
                      F.col("n").cast("double").alias("label"))
    return VectorAssembler(inputCols=["minute_num", "weekday_cat"], outputCol="features").transform(df)


def _tree(max_depth: int, max_bins: int, seed: int) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(featuresCol="features", labelCol="label", impurity="variance",
                                 maxDepth=max_depth, maxBins=max_bins, seed=seed)


def fit_profile_tree(split: DataFrame, max_depth: int = 5, max_bins: int = 32, seed: int = 42) -> DataFrame:
    """One regression tree (weekday categorical) and its predictions for every test row."""
    data = _ml_frame(split).cache()
    try:
        model = _tree(max_depth, max_bins, seed).fit(data.where(F.col("side") == "train"))
    finally:
        data.unpersist()
    return model.transform(data.where(F.col("side") == "test")).select(
        "minute_of_day", "weekday", "label", "prediction")


def tree_sweep(split: DataFrame, depths=(5, 6, 7), max_bins: int = 32, seed: int = 42) -> DataFrame:
    """Fit one tree per depth on the training side and report size and held-out squared error."""
    data = _ml_frame(split).cache()
    train = data.where(F.col("side") == "train")
    test = data.where(F.col("side") == "test")
    est = _tree(depths[0], max_bins, seed)
    grid = ParamGridBuilder().addGrid(est.maxDepth, list(depths)).build()
    try:
        fitted = list(est.fitMultiple(train, grid))
    finally:
        data.unpersist()
    rows = []
    for index, model in fitted:
        depth = grid[index][est.maxDepth]
        mse = (model.transform(test)
               .agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse")))
        rows.append(mse.select(F.lit(depth).cast("int").alias("max_depth"), F.lit(max_bins).cast("int").alias("max_bins"),
                               F.lit(model.numNodes).cast("int").alias("num_nodes"), "mse"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _stats(split: DataFrame) -> DataFrame:
    """Sums of products of x = (minute_of_day, weekday) and y = n, per side, in one aggregate."""
    m = F.col("minute_of_day").cast("double")
    w = F.col("weekday").cast("double")
    y = F.col("n").cast("double")
    aggs = []
    for side in ("train", "test"):
        on = F.col("side") == side

        def s(e, on=on):
            return F.sum(F.when(on, e))

        aggs += [
            F.count_if(on).alias(f"{side}_n"),
            s(m * m).alias(f"{side}_mm"), s(m * w).alias(f"{side}_mw"), s(w * w).alias(f"{side}_ww"),
            s(m * y).alias(f"{side}_my"), s(w * y).alias(f"{side}_wy"), s(y * y).alias(f"{side}_yy"),
        ]
    return split.agg(*aggs)


def _sse(prefix: str, w1, w2):
    """Sum of squared residuals sum (y - w1 m - w2 w)^2 from sufficient statistics."""
    def c(name):
        return F.coalesce(F.col(f"{prefix}_{name}"), F.lit(0.0))

    return (c("yy") - 2 * (w1 * c("my") + w2 * c("wy"))
            + w1 * w1 * c("mm") + 2 * w1 * w2 * c("mw") + w2 * w2 * c("ww"))


def fit_linear_exact(split: DataFrame) -> DataFrame:
    """Least squares without intercept or penalty: the 2x2 normal equations, solved in SQL.

    Weights are null when the training rows are empty or the system is singular.
    The one-row result keeps the sums of both sides beside the weights.
    """
    st = _stats(split)
    det = F.col("train_mm") * F.col("train_ww") - F.col("train_mw") * F.col("train_mw")
    ok = (F.col("train_n") > 0) & (det != 0)
    w1 = F.when(ok, (F.col("train_my") * F.col("train_ww") - F.col("train_wy") * F.col("train_mw")) / det)
    w2 = F.when(ok, (F.col("train_wy") * F.col("train_mm") - F.col("train_my") * F.col("train_mw")) / det)
    return st.withColumns({"weight_minute": w1, "weight_weekday": w2})


def score_holdout(split: DataFrame) -> DataFrame:
    """Prediction of the exact linear fit beside the label, for every test row.

    The two weights come from one scalar subquery over the one-row fit.
    """
    w = fit_linear_exact(split).select(F.struct("weight_minute", "weight_weekday")).scalar()
    return split.where(F.col("side") == "test").select(
        "minute_of_day", "weekday", F.col("n").cast("double").alias("label"),
        (w["weight_minute"] * F.col("minute_of_day") + w["weight_weekday"] * F.col("weekday")).alias("prediction"))


def fit_profile_linear(split: DataFrame) -> DataFrame:
    """Exact least-squares weights with training and test sizes and the held-out MSE.

    Weights and test error both come from the same single aggregate of sums
    of products, so the profile is read once.
    """
    fitted = fit_linear_exact(split)
    mse = F.when(F.col("test_n") > 0, _sse("test", F.col("weight_minute"), F.col("weight_weekday")) / F.col("test_n"))
    return fitted.select(
        "weight_minute", "weight_weekday",
        F.col("train_n").cast("long").alias("n_train"), F.col("test_n").cast("long").alias("n_test"),
        mse.alias("mse"))


def linear_sweep(split: DataFrame, params=((50, 1e-11),), tolerance: float = 1e-3, start=(0.0, 0.0)) -> DataFrame:
    """Least squares by full-batch gradient descent, one row per (iterations, step size).

    No intercept or penalty; w begins at ``start``. Step t uses g = mean over training
    rows of (w.x - y) x and w <- w - step / sqrt(t) * g; from t = 2 on it stops
    when the norm of the change is below ``tolerance * max(|w|, 1)``. The
    gradient is linear in w, so each step needs only the training sums.
    """
    plist = F.array(*[
        F.struct(F.lit(int(i)).alias("iterations"), F.lit(float(s)).alias("step_size")) for i, s in params])
    st = _stats(split).withColumn("p", F.explode(plist))
    n = F.col("train_n").cast("double")
    start_1, start_2 = (F.lit(float(w)) for w in start)
    init = F.struct(start_1.alias("w1"), start_2.alias("w2"), F.lit(0).alias("t"), F.lit(False).alias("done"))

    def step(acc, t):
        g1 = (acc["w1"] * F.col("train_mm") + acc["w2"] * F.col("train_mw") - F.col("train_my")) / n
        g2 = (acc["w1"] * F.col("train_mw") + acc["w2"] * F.col("train_ww") - F.col("train_wy")) / n
        rate = F.col("p.step_size") / F.sqrt(t.cast("double"))
        n1 = acc["w1"] - rate * g1
        n2 = acc["w2"] - rate * g2
        change = F.sqrt((n1 - acc["w1"]) ** 2 + (n2 - acc["w2"]) ** 2)
        norm = F.greatest(F.sqrt(n1 * n1 + n2 * n2), F.lit(1.0))
        stop = (t >= 2) & (change < F.lit(tolerance) * norm)
        return F.when(acc["done"], acc).otherwise(
            F.struct(n1.alias("w1"), n2.alias("w2"), t.alias("t"), stop.alias("done")))

    run = F.when(F.col("train_n") > 0, F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.col("p.iterations"), F.lit(1))), init, step))
    res = st.withColumn("fit", run)
    w1 = F.when(F.col("p.iterations") > 0, F.coalesce(F.col("fit.w1"), start_1)).otherwise(start_1)
    w2 = F.when(F.col("p.iterations") > 0, F.coalesce(F.col("fit.w2"), start_2)).otherwise(start_2)
    return res.select(
        F.col("p.iterations").alias("iterations"), F.col("p.step_size").alias("step_size"),
        F.when(F.col("p.iterations") > 0, F.coalesce(F.col("fit.t"), F.lit(0))).otherwise(F.lit(0)).cast("int").alias("iterations_run"),
        w1.alias("weight_minute"), w2.alias("weight_weekday"),
        F.lit(0.0).alias("intercept"),
        F.when(F.col("test_n") > 0, _sse("test", w1, w2) / F.col("test_n")).alias("mse"),
    )


# Where the chain of fits begins unless told otherwise: the weights that an earlier run ended with.
EARLIER_WEIGHTS = (0.6722928916506891, 0.005505889905483374)
CHAIN = ((50, 1e-5), (50, 1e-6), (50, 1e-7), (50, 1e-8))


def linear_chain(split: DataFrame, params=CHAIN, start=EARLIER_WEIGHTS) -> DataFrame:
    """Gradient-descent fits as in ``linear_sweep``, each beginning with the weights the previous one ended with.

    Returns one row per (iterations, step size), numbered from 1, with the weights before and after. Every run needs the one before, so
    they follow each other on the driver; the data is one profile of at most a row per minute of the week.
    """
    split = materialize(split)
    rows = []
    for run, (iterations, step_size) in enumerate(params, 1):
        fit = linear_sweep(split, [(iterations, step_size)], start=start).first()
        rows.append((run, int(iterations), float(step_size), fit["iterations_run"], *map(float, start), fit["weight_minute"], fit["weight_weekday"], fit["mse"]))
        start = (fit["weight_minute"], fit["weight_weekday"])
    return split.sparkSession.createDataFrame(rows, "run int, iterations int, step_size double, iterations_run int, start_minute double, "
                                              "start_weekday double, weight_minute double, weight_weekday double, mse double")


def holdout_mse(split: DataFrame, tree_depth: int = 5, max_bins: int = 32, seed: int = 42) -> DataFrame:
    """Held-out MSE and test size of the exact linear model and of one tree."""
    lin = score_holdout(split).agg(
        F.lit("linear").alias("model"), F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse"))
    tree = fit_profile_tree(split, tree_depth, max_bins, seed).agg(
        F.lit("tree").alias("model"), F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse"))
    return lin.unionByName(tree)


def features_as_array(df: DataFrame, col: str = "features") -> DataFrame:
    """Turn an MLlib vector column into an array of doubles."""
    return df.withColumn(col, vector_to_array(F.col(col)))

"""Model jobs: propensity and outcome models, action values, calibration,
factorization-machine training and search, and daily incremental updates."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.exprs import clip, log_loss_term, row_sum, sigmoid, utc_day
from vitrine.functions.text import canonical_level, strip_blanks
from vitrine.operators import embed, factorization, metrics, models, split
from vitrine.operators.features import CUSTOMER_FEATURES, CUSTOMER_TYPES, REGIONS, interaction_name
from vitrine.operators.hierarchy import ActionTree
from vitrine.plans.base import SCORED_VERSION, SEED, evaluation, firsts, live_profiles, steps
from vitrine.plans.campaign import eligible_rewards, expected_rewards, featured_steps, latest_steps, product_rewards, step_features
from vitrine.plans.hierarchies import action_tree
from vitrine.plans.splits import TEST_DAYS, VAL_DAYS
from vitrine.plans.weighting import impression_weights, observed_weights
from vitrine.session import checkpointed, run_dir
from vitrine.sources.inputs import ACTIONS, PRODUCTS, PURCHASE_COLUMNS

# ---------------------------------------------------------------- propensities

PROPENSITY_FEATURES = [
    "age", "age_isnull", "income", "income_isnull", "is_prime_member",
    "type_A", "type_B", "type_C", "type_other", "north", "south", "east", "west", "region_other",
]


def propensity_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Step rows with customer features for the propensity model."""
    p = live_profiles(spark, table_dir)
    t = canonical_level("customer_type", CUSTOMER_TYPES)
    r = canonical_level("region", REGIONS)
    feats = p.select(
        "customer_id",
        F.coalesce(F.col("age"), F.lit(0.0)).alias("age"),
        F.col("age").isNull().cast("int").alias("age_isnull"),
        F.coalesce(F.col("income"), F.lit(0.0)).alias("income"),
        F.col("income").isNull().cast("int").alias("income_isnull"),
        F.coalesce(F.col("is_prime_member"), F.lit(0)).alias("is_prime_member"),
        *[(t == lv).cast("int").alias(lv) for lv in CUSTOMER_TYPES],
        t.isNull().cast("int").alias("type_other"),
        *[(r == lv).cast("int").alias(lv) for lv in REGIONS],
        r.isNull().cast("int").alias("region_other"),
    )
    s = steps(spark, table_dir).select("customer_id", "step", "action")
    out = s.join(feats, "customer_id", "left")
    # Without a live profile every value is missing: flags 1, "other" levels 1.
    fill = {c: 0 for c in PROPENSITY_FEATURES}
    fill.update({"age_isnull": 1, "income_isnull": 1, "type_other": 1, "region_other": 1})
    return out.fillna(fill)


def propensity_probabilities(spark: SparkSession, table_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """(customer_id, step, action, p) for each of the six actions, out of fold and calibrated."""
    rows = propensity_rows(spark, table_dir)
    scored = models.out_of_fold_multiclass(rows, PROPENSITY_FEATURES, "action", ACTIONS, "customer_id", k, seed)
    cells = [F.struct(F.lit(a).alias("action"), F.col(f"p_{i}").alias("p")) for i, a in enumerate(ACTIONS)]
    return scored.select("customer_id", "step", F.explode(F.array(*cells)).alias("c")).select(
        "customer_id", "step", "c.action", "c.p"
    )


def propensity_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Calibrated out-of-fold action propensities per step row; the model fitted
    on all rows is saved with its feature list."""
    rows = propensity_rows(spark, table_dir)
    out_dir = run_dir(spark, "propensity_model")
    index = F.create_map(*[x for i, a in enumerate(ACTIONS) for x in (F.lit(a), F.lit(float(i)))])
    from pyspark.ml.classification import LogisticRegression

    data = models.assemble(rows, PROPENSITY_FEATURES).withColumn("_label", index[F.col("action")])
    full = LogisticRegression(featuresCol="features", labelCol="_label", family="multinomial", regParam=1e-3).fit(
        data.where(F.col("_label").isNotNull())
    )
    full.write().overwrite().save(os.path.join(out_dir, "model"))
    spark.createDataFrame([(i, f) for i, f in enumerate(PROPENSITY_FEATURES)], "position int, feature string").write.mode(
        "overwrite"
    ).parquet(os.path.join(out_dir, "features"))
    probs = propensity_probabilities(spark, table_dir)
    probs.write.mode("overwrite").parquet(os.path.join(out_dir, "probabilities"))
    return spark.read.parquet(os.path.join(out_dir, "probabilities"))


def model_based_ipw(spark: SparkSession, table_dir: str) -> DataFrame:
    """m / (p + 1e-8) of the taken action, limited to [0.1, 10]."""
    s = steps(spark, table_dir).select("customer_id", "step", "action")
    n = s.agg(F.count("*").alias("_n"))
    m = s.groupBy("action").agg(F.count("*").alias("_c")).crossJoin(n).select("action", (F.col("_c") / F.col("_n")).alias("_m"))
    p = propensity_probabilities(spark, table_dir)
    out = s.join(m, "action", "left").join(p, ["customer_id", "step", "action"], "left")
    return out.select("customer_id", "step", "action", clip(F.col("_m") / (F.col("p") + F.lit(1e-8)), 0.1, 10.0).alias("weight"))


# ------------------------------------------------------------- outcome models


def design_columns(node_columns) -> list[str]:
    return list(CUSTOMER_FEATURES) + list(node_columns) + [
        interaction_name(n, f) for n in node_columns for f in CUSTOMER_FEATURES
    ]


def outcome_rows(spark: SparkSession, table_dir: str, tree=None) -> tuple[DataFrame, list[str]]:
    """Step rows with the design columns, purchase targets and the truncated weight."""
    tree = tree or action_tree(spark, table_dir)
    sf = step_features(spark, table_dir, tree)
    inter = [(F.col(n) * F.col(f)).cast("double").alias(interaction_name(n, f)) for n in tree.node_columns for f in CUSTOMER_FEATURES]
    sf = sf.select("*", *inter)
    buys = steps(spark, table_dir).select("customer_id", "step", *PURCHASE_COLUMNS)
    w = observed_weights(spark, table_dir).select("customer_id", "step", "weight")
    rows = sf.join(buys, ["customer_id", "step"]).join(w, ["customer_id", "step"])
    return rows, design_columns(tree.node_columns)


def fit_outcome_models(spark: SparkSession, table_dir: str, save_dir: str | None = None, tree=None):
    """One weighted logistic model per product; returns ({product: coefs}, design)."""
    rows, design = outcome_rows(spark, table_dir, tree)
    shared = models.assemble(rows, design).select("features", "weight", *PURCHASE_COLUMNS)
    shared = checkpointed(shared)
    from pyspark.ml.classification import LogisticRegression

    def fitted(product: str) -> dict[str, float]:
        data = shared.withColumn("_label", (F.col(f"purchased_{product}") > 0).cast("double"))
        model = LogisticRegression(featuresCol="features", labelCol="_label", weightCol="weight", regParam=1e-3).fit(data)
        if save_dir:
            model.write().overwrite().save(os.path.join(save_dir, f"product={product}"))
        return models.coefficients(model, design)

    with ThreadPoolExecutor(len(PRODUCTS)) as pool:
        return dict(zip(PRODUCTS, pool.map(fitted, PRODUCTS), strict=True)), design


def _coefficient_rows(spark: SparkSession, coefs) -> DataFrame:
    rows = [(p, f, float(c)) for p, cs in coefs.items() for f, c in cs.items()]
    return spark.createDataFrame(rows, "product string, feature string, coefficient double")


def outcome_models_per_product(spark: SparkSession, table_dir: str) -> DataFrame:
    """Coefficients of the weighted purchase models; models saved per product."""
    save = os.path.join(run_dir(spark, "outcome_models"), "models")
    coefs, _ = fit_outcome_models(spark, table_dir, save)
    return _coefficient_rows(spark, coefs)


def coefficient_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Review table of the weighted purchase models: one row per product and design column."""
    coefs, _ = fit_outcome_models(spark, table_dir)
    return _coefficient_rows(spark, coefs)


def logit_under(coefs: dict[str, float], active: set[str]) -> Column:
    """The purchase logit of a row with the customer features if the nodes in ``active``
    were on: their terms and interactions fold into one intercept and one slope a feature."""
    slopes = {f: coefs[f] + sum(coefs[interaction_name(n, f)] for n in active) for f in CUSTOMER_FEATURES}
    return models.linear_logit({"intercept": coefs["intercept"] + sum(coefs[n] for n in active), **slopes})


def modelled_rewards(spark: SparkSession, table_dir: str, tree: ActionTree) -> dict[str, Column]:
    """Per action, its expected reward under the purchase models; see ``expected_rewards``."""
    coefs, _ = fit_outcome_models(spark, table_dir, tree=tree)
    rewards = {column.removeprefix("purchased_"): r for column, r in product_rewards(spark, table_dir).items()}
    return expected_rewards(tree, lambda action: {p: logit_under(coefs[p], tree.active_nodes(action)) for p in PRODUCTS}, rewards)


def action_value_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Expected reward of every eligible action at each customer's latest step."""
    tree = action_tree(spark, table_dir)
    options = eligible_rewards(modelled_rewards(spark, table_dir, tree))
    rows = latest_steps(featured_steps(spark, table_dir)).select("customer_id", options.alias("_options"))
    each = rows.select("customer_id", F.array_min("_options").alias("_best"), F.explode("_options").alias("_o"))
    return each.select("customer_id", "_o.action", (-F.col("_o.loss")).alias("value"), (F.col("_o.action") == F.col("_best.action")).alias("best"))


PENALTIES = (3.0, 1.0, 0.3, 0.1, 0.01)
#: Boosting rounds and depth of the trees.
TREES = ((5, 1), (20, 1), (20, 2))
PLATT_PENALTY = 0.1


def _best_setting(estimator, settings: list[dict], train: DataFrame, seed: int, folds: int = 4):
    """``estimator`` with the setting that has the lowest log loss on training customers that a
    fit has not seen; of equal ones the first."""
    fold = models.fold_of("customer_id", folds, seed)

    def loss(task: tuple[int, int]) -> float:
        setting, held = task
        model = estimator.copy(settings[setting]).fit(train.where(fold != held))
        term = log_loss_term(F.get(vector_prob(), 1), F.col("_label"))
        return model.transform(train.where(fold == held)).agg(F.sum(term)).first()[0] or 0.0

    tasks = [(setting, held) for setting in range(len(settings)) for held in range(folds)]
    with ThreadPoolExecutor(8) as pool:
        losses = list(pool.map(loss, tasks))
    best = min(range(len(settings)), key=lambda i: (sum(x for (n, _), x in zip(tasks, losses, strict=True) if n == i), i))
    return estimator.copy(settings[best])


def boosted_vs_logistic_outcome(spark: SparkSession, table_dir: str, seed: int = SEED) -> DataFrame:
    """Calibrated boosted trees vs weighted logistic regression on held-out customers."""
    from pyspark.ml.classification import GBTClassifier, LogisticRegression

    rows, design = outcome_rows(spark, table_dir)
    rows = rows.withColumn("_label", (row_sum([F.col(c) for c in PURCHASE_COLUMNS]) > 0).cast("double"))
    rows = split.random_labels(rows, "customer_id", 0.2, 0.1, seed)
    data = models.assemble(rows, design).select("customer_id", "features", "weight", "_label", "split")
    data = checkpointed(data)
    train = data.where(F.col("split") != "test")
    test = data.where(F.col("split") == "test")
    calib_mask = models.fold_of("customer_id", 5, seed + 1) == 0
    gbt = GBTClassifier(
        featuresCol="features", labelCol="_label", weightCol="weight", stepSize=0.1, minInstancesPerNode=20, seed=seed,
    )
    fitting = train.where(~calib_mask)
    gbt_model = _best_setting(gbt, [{gbt.maxIter: n, gbt.maxDepth: d} for n, d in TREES], fitting, seed + 2).fit(fitting)
    # Platt scaling on held-out training customers: a one-feature logistic
    # regression on the boosted logit, unweighted so it maps scores to the
    # observed purchase rate; its penalty keeps it near that rate on a small fold.
    def logit_features(df):
        p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.get(vector_prob(), 1)))
        return models.assemble(df.select("_label", F.log(p / (1 - p)).alias("_z")), ["_z"], "_zf")

    calib = logit_features(gbt_model.transform(train.where(calib_mask)).drop("weight"))
    platt = LogisticRegression(featuresCol="_zf", labelCol="_label", regParam=PLATT_PENALTY).fit(calib)
    gbt_test = logit_features(gbt_model.transform(test))
    gbt_test = platt.transform(gbt_test).select("_label", F.get(vector_prob(), 1).alias("score"))
    lr = LogisticRegression(featuresCol="features", labelCol="_label", weightCol="weight")
    lr = _best_setting(lr, [{lr.regParam: p} for p in PENALTIES], train, seed + 1).fit(train)
    lr_test = lr.transform(test).select("_label", F.get(vector_prob(), 1).alias("score"))
    parts = []
    for name, scored in (("boosted_calibrated", gbt_test), ("weighted_logistic", lr_test)):
        s = scored.withColumn("model", F.lit(name)).withColumnRenamed("_label", "clicked")
        th = metrics.thresholds(s, ["model"])
        auc = metrics.roc_auc(th, ["model"])
        loss = s.groupBy("model").agg(F.count("*").alias("n"), F.avg(log_loss_term(F.col("score"), F.col("clicked"))).alias("log_loss"))
        parts.append(loss.join(auc, "model").select("model", "n", "auc", "log_loss"))
    return parts[0].unionByName(parts[1])


def vector_prob():
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col("probability"))


# ------------------------------------------------------------ click models

CLICK_FEATURES = ["intercept", "segment_a", "segment_b", "device_mobile", "device_desktop", "age"]


def click_features(df: DataFrame) -> DataFrame:
    """The six features of the incremental click model."""
    seg = F.upper(strip_blanks("customer_segment"))
    dev = F.lower(strip_blanks("device_type"))
    return df.select(
        "*",
        F.lit(1.0).alias("intercept"),
        F.coalesce((seg == "A").cast("double"), F.lit(0.0)).alias("segment_a"),
        F.coalesce((seg == "B").cast("double"), F.lit(0.0)).alias("segment_b"),
        F.coalesce((dev == "mobile").cast("double"), F.lit(0.0)).alias("device_mobile"),
        F.coalesce((dev == "desktop").cast("double"), F.lit(0.0)).alias("device_desktop"),
        F.coalesce(F.col("customer_age") / F.lit(100.0), F.lit(0.0)).alias("age"),
    )


def incremental_logistic_update(spark: SparkSession, table_dir: str, state_dir: str | None = None) -> DataFrame:
    """One weighted gradient step per UTC event day, from zero, theta stored per day; a run
    with the ``state_dir`` of an earlier one continues after its last day."""
    rows = click_features(impression_weights(spark, table_dir)).withColumn("_day", utc_day("event_ts"))
    return models.daily_gradient_steps(
        spark, rows, "_day", CLICK_FEATURES, "clicked", "weight", state_dir or run_dir(spark, "incremental_logistic")
    )


def isotonic_calibration(spark: SparkSession, table_dir: str) -> DataFrame:
    """Isotonic map from score to click rate fitted on 'val' rows, applied to 'test' rows."""
    from pyspark.ml.regression import IsotonicRegression

    ev = evaluation(spark, table_dir, SCORED_VERSION)
    labels = split.temporal_labels(firsts(spark, table_dir).select("impression_id", "event_ts"), "event_ts", VAL_DAYS, TEST_DAYS)
    ev = ev.join(labels.select("impression_id", "split"), "impression_id")
    fit = ev.where(F.col("split") == "val").select("score", F.col("clicked").cast("double").alias("label"))
    model = IsotonicRegression(featuresCol="score", labelCol="label").fit(fit)
    test = ev.where(F.col("split") == "test").select("impression_id", "score")
    return model.setPredictionCol("calibrated").transform(test).select("impression_id", "score", "calibrated")


# ------------------------------------------------------- factorization machine

FM_FIELDS = embed.FIELDS


def coded_firsts(spark: SparkSession, table_dir: str, *others: str) -> DataFrame:
    """First deliveries with FM field codes and the columns ``others``; stored, as their first or
    last day must be known before they are learned from."""
    rows = embed.field_codes(firsts(spark, table_dir))
    return checkpointed(rows.select("event_ts", "clicked", *others, *(f"code_{f}" for f in FM_FIELDS)))


def fm_frames(spark: SparkSession, table_dir: str) -> DataFrame:
    """First deliveries with FM field codes and their temporal split."""
    return split.temporal_labels(coded_firsts(spark, table_dir), "event_ts", VAL_DAYS, TEST_DAYS)


def _fm_tallies(spark: SparkSession, table_dir: str) -> DataFrame:
    """What the click model learns from ('train') and is checked on ('val')."""
    rows = factorization.ready_rows(fm_frames(spark, table_dir).where("split <> 'test'"), FM_FIELDS, "clicked")
    return checkpointed(factorization.tallied(rows, [f"code_{f}" for f in FM_FIELDS], {s: f"split = '{s}'" for s in ("train", "val")}))


#: How strongly the parameters of an id are held at zero; chosen on 'val'.
FM_PRECISIONS = (3.0, 10.0, 30.0)


def fm_training(spark: SparkSession, table_dir: str, version: str = "fm_trained") -> DataFrame:
    """Train an FM click model on 'train' (the precision chosen on 'val') and write its
    parameters as a versioned table in the stored layout."""
    data, train = _fm_tallies(spark, table_dir), factorization.tally("train")
    options = {"models": len(FM_PRECISIONS), "precision": FM_PRECISIONS}
    machine = factorization.first_fit(data, FM_FIELDS, learned="_weight_train > 0", rated=train, **options)
    machine, _, losses = factorization.fit(data, machine, learn=[train] * len(FM_PRECISIONS), check=factorization.tally("val"))
    path = os.path.join(run_dir(spark, "fm_parameters"), f"model_version={version}")
    machine.table(spark, int(losses.argmin())).drop("precision").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("field", "id", "w", "v", F.lit(version).alias("model_version"))


FM_GRID = [(f, s, r) for f in (4, 8) for s in (0.01, 0.05) for r in (0.0, 0.01)]


def hyperparameter_search(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every grid setting trained on 'train' and scored by log loss on 'val'; all settings
    learn in the same passes over the log."""
    data, train = _fm_tallies(spark, table_dir), factorization.tally("train")
    sizes, steps, decay = zip(*FM_GRID, strict=True)
    machine = factorization.first_fit(data, FM_FIELDS, learned="_weight_train > 0", rated=train, models=len(FM_GRID))
    machine = factorization.descend(data, machine.unfitted(sizes), train, steps, decay)
    val, losses = data.where("_weight_val > 0"), []
    for i in range(len(FM_GRID)):
        scored = embed.score(val, machine.table(spark, i), FM_FIELDS)
        loss = log_loss_term(F.col("score"), F.col("_label_val")) * F.col("_weight_val")
        losses.append(scored.agg(F.sum(loss) / F.sum("_weight_val")).first()[0])
    best = min(range(len(FM_GRID)), key=lambda i: (losses[i], i))
    rows = [(f, s, r, losses[i], i == best) for i, (f, s, r) in enumerate(FM_GRID)]
    return spark.createDataFrame(rows, "factor_size int, step_size double, reg_param double, val_log_loss double, best boolean")

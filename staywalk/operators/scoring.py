"""Applying a boosted-tree booking model, measuring its ranking quality, and fitting a new one.

A model is a table of tree nodes: (tree_id, node_id, feature, split_value, yes_id, no_id,
missing_id, leaf_value). An inner node sends a row to ``yes_id`` when the feature value is below
``split_value``, to ``no_id`` otherwise and to ``missing_id`` when the value is null. The score is
the sum of one leaf per tree, and the booking probability is its logistic sigmoid.

A model of checked, bounded size is compiled into one Spark expression (a nested CASE per tree),
so scoring is a projection inside whole-stage code generation. A larger model is applied by
walking every row down all trees with joins on the node table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywalk.config import MODEL_FEATURES
from staywalk.functions.columns import sigmoid
from staywalk.operators.ordering import prefix_sum
from staywalk.runtime import materialize

# Largest model (in nodes) that is compiled into an expression; bigger ones are joined.
MAX_COMPILED_NODES = 20_000
# Decimals at which predictions count as equal when ranking them.
AUC_DIGITS = 12


def _tree_expression(nodes: dict, node_id, features, depth: int = 0) -> Column:
    """A tree as nested CASE expressions.

    A child id that is null or absent from the tree ends the descent without a leaf, and a leaf
    without a value adds nothing; both count as 0 in the sum of leaves.
    """
    node = nodes.get(node_id) if node_id is not None else None
    if node is None:
        return F.lit(0.0)
    if node["feature"] is None:
        leaf = node["leaf_value"]
        return F.lit(0.0 if leaf is None else float(leaf))
    if depth > 256:
        raise ValueError("tree deeper than 256 levels")
    value = F.col(node["feature"]) if node["feature"] in features else F.lit(None).cast("double")
    yes = _tree_expression(nodes, node["yes_id"], features, depth + 1)
    no = _tree_expression(nodes, node["no_id"], features, depth + 1)
    split = F.lit(node["split_value"]).cast("double")
    # The branch for missing values mostly equals one of the others and is then not written again.
    if node["missing_id"] == node["yes_id"]:
        return F.when(value.isNull() | (value < split), yes).otherwise(no)
    if node["missing_id"] == node["no_id"]:
        return F.when(value < split, yes).otherwise(no)
    missing = _tree_expression(nodes, node["missing_id"], features, depth + 1)
    return F.when(value.isNull(), missing).when(value < split, yes).otherwise(no)


def compile_model(
    model: DataFrame, max_nodes: int = MAX_COMPILED_NODES, features=MODEL_FEATURES
) -> Column | None:
    """The model's raw score as an expression, or None when the model exceeds ``max_nodes``.

    Only the first ``max_nodes + 1`` rows are ever fetched, so the size check itself is bounded.
    """
    rows = model.dropDuplicates(["tree_id", "node_id"]).limit(max_nodes + 1).collect()
    if len(rows) > max_nodes:
        return None
    trees: dict[int, dict] = {}
    for r in rows:
        trees.setdefault(r["tree_id"], {})[r["node_id"]] = r.asDict()
    if not trees:
        return F.lit(0.0)
    total = None
    for tree_id in sorted(trees):
        expr = _tree_expression(trees[tree_id], 0, set(features))
        total = expr if total is None else total + expr
    return total


def score_by_traversal(features: DataFrame, model: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the raw ``score`` of every row, by moving it down each tree one level per join.

    Used for models too large to compile, with the same results: a missing child or an absent tree
    adds nothing. Each level is written, so it is computed once.
    """
    nodes = materialize(
        model.dropDuplicates(["tree_id", "node_id"]).select(
            "tree_id", "node_id", "feature", "split_value", "yes_id", "no_id", "missing_id", "leaf_value"
        ),
        "nodes",
    )
    names = [c for c in MODEL_FEATURES if c in features.columns]
    values = F.create_map(*[x for c in names for x in (F.lit(c), F.col(c).cast("double"))])
    rows = materialize(
        features.select(*keys, values.alias("values")).withColumn("_row", F.monotonically_increasing_id()), "rows"
    )
    trees = F.array(*[F.lit(r["tree_id"]) for r in nodes.select("tree_id").distinct().collect()])
    state = rows.select("_row", "values", F.explode(trees).alias("tree_id")).withColumn("node_id", F.lit(0))
    leaves = []
    while True:
        at = materialize(state.join(nodes, ["tree_id", "node_id"]), "level")
        leaves.append(at.where("feature is null").select("_row", "tree_id", "leaf_value"))
        at = at.where("feature is not null")
        if at.isEmpty():
            break
        v = F.try_element_at("values", F.col("feature"))
        child = F.when(v.isNull(), F.col("missing_id")).when(v < F.col("split_value"), F.col("yes_id"))
        state = at.select("_row", "values", "tree_id", child.otherwise(F.col("no_id")).alias("node_id"))
    sums = reduce(DataFrame.unionByName, leaves).groupBy("_row").agg(F.sum("leaf_value").alias("score"))
    return rows.join(sums, "_row", "left").select(*keys, F.coalesce("score", F.lit(0.0)).alias("score"))


def score_propensity(
    features: DataFrame, model: DataFrame, keys=("client_id", "product_id"), max_nodes: int = MAX_COMPILED_NODES
) -> DataFrame:
    """(keys..., prediction): the model's booking probability for every row of ``features``.

    A model of up to ``max_nodes`` nodes is compiled into an expression.
    """
    keys = list(keys)
    compiled = compile_model(model, max_nodes)
    if compiled is not None:
        return features.select(*keys, sigmoid(compiled).alias("prediction"))
    raw = score_by_traversal(features, model, keys)
    return raw.select(*keys, sigmoid("score").alias("prediction"))


def auc(scored: DataFrame, prediction: str = "prediction", label: str = "booking_flag") -> DataFrame:
    """Exact ROC AUC with ties counted one half: (rows, positives, auc), auc null for one class.

    Rows are grouped by prediction value; the negatives below each value come from a running sum
    over the distinct values, split into balanced sorted ranges.
    """
    # Predictions are compared at 12 decimals, so that equal scores summed in another order
    # still tie.
    per_value = scored.groupBy(F.round(prediction, AUC_DIGITS).alias(prediction)).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
    )
    running = prefix_sum(per_value, [], [prediction], "neg", "neg_through")
    wins = running.select(
        (F.col("pos").cast("double") * (F.col("neg_through") - F.col("neg")).cast("double")
         + F.lit(0.5) * F.col("pos").cast("double") * F.col("neg").cast("double")).alias("w"),
        "pos",
        "neg",
    )
    totals = wins.agg(
        F.sum("w").alias("w"), F.sum("pos").alias("p"), F.sum("neg").alias("n")
    )
    return totals.select(
        (F.coalesce(F.col("p"), F.lit(0)) + F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("rows"),
        F.coalesce(F.col("p"), F.lit(0)).cast("long").alias("positives"),
        F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("w") / (F.col("p").cast("double") * F.col("n").cast("double"))).alias("auc"),
    )


def fit_booking_model(matrix: DataFrame, seed: int = 42, max_iter: int = 60, max_depth: int = 5):
    """Fits a gradient-boosted tree classifier on ``features`` against ``booking_flag``.

    Returns the fitted pipeline model; its ``transform`` adds a ``probability`` vector.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector

    prepared = matrix.select(
        "client_id",
        "product_id",
        array_to_vector(F.transform("features", lambda x: x.cast("double"))).alias("vector"),
        F.col("booking_flag").cast("double").alias("label"),
    )
    gbt = GBTClassifier(
        featuresCol="vector", labelCol="label", maxIter=max_iter, maxDepth=max_depth, seed=seed
    )
    return Pipeline(stages=[gbt]).fit(prepared), prepared


def predict_booking(model, matrix: DataFrame) -> DataFrame:
    """(client_id, product_id, prediction) from a model returned by :func:`fit_booking_model`."""
    from pyspark.ml.functions import array_to_vector, vector_to_array

    prepared = matrix.select(
        "client_id",
        "product_id",
        array_to_vector(F.transform("features", lambda x: x.cast("double"))).alias("vector"),
    )
    return model.transform(prepared).select(
        "client_id", "product_id", vector_to_array("probability")[1].alias("prediction")
    )

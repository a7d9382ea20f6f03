"""Prune a random forest to a smaller depth without retraining.

Trees are built level by level, and no level depends on deeper ones. Truncating a deep forest is therefore equivalent
to training a shallower one with the same data, seed and other settings.
"""

from dataclasses import replace
from functools import partial

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col, expr

from wearline.models.model import RulModel
from wearline.session import run_concurrently
from wearline.workspace import materialize, allocate_scratch_dir, scratch_scope


def prune_forest(spark: SparkSession, forest: RulModel, max_depth: int) -> RulModel:
    """Return the forest with its nodes at ``max_depth`` converted to leaves."""
    if max_depth > forest.settings.max_depth:
        raise ValueError(
            f"a forest of depth {forest.settings.max_depth} cannot be pruned to depth {max_depth}"
        )
    if max_depth == forest.settings.max_depth:
        return forest
    members = run_concurrently(
        spark,
        *(
            partial(_prune_subforest, spark, member, max_depth)
            for member in forest.members
        ),
    )
    return RulModel(
        forest.scaler, replace(forest.settings, max_depth=max_depth), tuple(members)
    )


def _prune_subforest(
    spark: SparkSession, member: RandomForestRegressionModel, max_depth: int
) -> RandomForestRegressionModel:
    """Prune a subforest by saving it, clearing the child pointers at ``max_depth`` and reloading it.

    Spark saves a forest as a table of nodes, each with its own prediction, and loads childless nodes as leaves.
    """
    with scratch_scope(spark):
        model_dir = allocate_scratch_dir(spark, "forest")
        member.write().save(model_dir)
        nodes = materialize(spark.read.parquet(f"{model_dir}/data"), "nodes")
        children = expr(
            "sort_array(collect_list(array(nodeData.id, nodeData.leftChild, nodeData.rightChild)))"
        )
        next_level_sql = "filter(flatten(transform(level, id -> slice(children[id], 2, 2))), id -> id >= 0)"
        last_level_sql = f"aggregate(array_repeat(0, {max_depth}), array(0), (level, step) -> {next_level_sql})"
        trees = nodes.groupBy("treeID").agg(children.alias("children"))
        leaves = trees.selectExpr(
            "treeID", f"explode({last_level_sql}) AS id", "-1 AS no_child"
        )
        node = col("nodeData")
        for child_field in ("leftChild", "rightChild"):
            node = node.withField(
                child_field, coalesce("no_child", f"nodeData.{child_field}")
            )
        flagged_nodes = nodes.withColumn("id", col("nodeData.id")).join(
            leaves, ["treeID", "id"], "left"
        )
        flagged_nodes.select("treeID", node.alias("nodeData")).write.mode(
            "overwrite"
        ).parquet(f"{model_dir}/data")
        return RandomForestRegressionModel.load(model_dir).copy(
            {member.maxDepth: max_depth}
        )

"""The risk that an order line loses money, learned from earlier lines.

The model is a table of line and loss counts: over all lines, per discount bucket, per exact
discount, and per discount and sub-category. A line's probability starts from the share over
all lines and moves towards the share of each finer group, the more so the more lines that
group has. Counts of further lines can simply be added to the table.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.money import discount_bucket_rank
from ordermart.sources.tables import read_staged_lines
from ordermart.sources.warehouse import discard_versions, publish_versions, read_version, warehouse_root, write_version

GROUPS = ["bucket", "discount", "sub_category"]  # each level groups by one column more
PRIOR_LINES = 20  # how many lines of a group weigh as much as the coarser group's share
MODEL_TABLE, SCORES_TABLE, ERROR_TABLE = "loss_risk_model", "loss_risk_scores", "loss_risk_error"


def _with_bucket(lines: DataFrame) -> DataFrame:
    return lines.withColumn("bucket", discount_bucket_rank(F.col("discount")))


def learn_loss_shares(lines: DataFrame) -> DataFrame:
    """Counts of lines and losses per level and group; lines without a profit are left out."""
    known = _with_bucket(lines.where("profit is not null"))
    # grouping_id has one bit set for every column that a level does not group by.
    level = F.lit(len(GROUPS)) - F.bit_count(F.grouping_id())
    counts = known.rollup(*GROUPS).agg(level.alias("level"), F.count(F.lit(1)).alias("lines"), F.count_if(F.col("profit") < 0).alias("losses"))
    return counts.select("level", *GROUPS, "lines", "losses")


def score_loss_risk(lines: DataFrame, model: DataFrame) -> DataFrame:
    """``lines`` with ``loss_probability``, and ``bucket_share``: the plain share of losses in the
    line's discount bucket (of all lines if the model lacks the bucket), to compare with.

    Only values known when ordering are used. An empty model gives 0.5 and no share.
    """
    total = model.where("level = 0").agg(F.sum("lines"), F.sum("losses")).first()
    count, losses = total[0] or 0, total[1] or 0
    scored = _with_bucket(lines).withColumns({
        "loss_probability": F.lit((losses + 0.5 * PRIOR_LINES) / (count + PRIOR_LINES)),
        "bucket_share": F.lit(losses / count if count else None).cast("double"),
    })
    for level in range(1, len(GROUPS) + 1):
        keys = GROUPS[:level]
        group = model.where(F.col("level") == level).select(*[F.col(key).alias(f"_{key}") for key in keys], "lines", "losses")
        scored = scored.join(group, reduce(and_, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]), "left")
        if level == 1:
            scored = scored.withColumn("bucket_share", F.coalesce(F.col("losses") / F.col("lines"), "bucket_share"))
        moved = (F.col("losses") + PRIOR_LINES * F.col("loss_probability")) / (F.col("lines") + PRIOR_LINES)
        scored = scored.withColumn("loss_probability", F.coalesce(moved, "loss_probability")).drop(*group.columns)
    return scored.drop("bucket")


def squared_errors(scored: DataFrame) -> DataFrame:
    """One row: lines with a known ``loss``, and the mean squared error of the model and of the
    plain bucket shares on them."""
    truth = F.col("loss").cast("int")
    return scored.where("loss is not null").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg((F.col("loss_probability") - truth) ** 2).alias("model_error"),
        F.avg((F.col("bucket_share") - truth) ** 2).alias("baseline_error"),
    )


def score_recent_lines(spark: SparkSession, stg: DataFrame, root: str) -> DataFrame:
    """Learn from all lines but those of the last year, and score these.

    The model, the scores and the errors are published together as warehouse tables, so that
    later lines can be scored with :func:`score_loss_risk`.
    """
    year_ago = F.add_months(F.lit(stg.agg(F.max("order_date")).first()[0]).cast("date"), -12)
    versions: dict[str, str] = {}
    try:
        versions[MODEL_TABLE] = write_version(learn_loss_shares(stg.where(F.col("order_date") <= year_ago)), root, MODEL_TABLE)
        recent = score_loss_risk(stg.where(F.col("order_date") > year_ago), read_version(spark, root, versions[MODEL_TABLE]))
        scores = recent.select("row_id", (F.col("profit") < 0).alias("loss"), "loss_probability", "bucket_share")
        versions[SCORES_TABLE] = write_version(scores, root, SCORES_TABLE)
        stored = read_version(spark, root, versions[SCORES_TABLE])
        versions[ERROR_TABLE] = write_version(squared_errors(stored), root, ERROR_TABLE)
        publish_versions(spark, root, versions)
    except BaseException:
        discard_versions(spark, root, versions)
        raise
    return stored.select("row_id", "loss", "loss_probability")


def score_recent_lines_job(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """The probability that each order line of the last year loses money."""
    return score_recent_lines(spark, read_staged_lines(spark, tables_dir), warehouse_root(spark, warehouse))

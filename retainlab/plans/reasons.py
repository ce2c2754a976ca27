"""Why founders leave: the survey answers that go with leaving, overall and for each founder."""

from __future__ import annotations

import uuid
from itertools import groupby

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainlab.operators import tuning
from retainlab.operators.association import level_pair_rates
from retainlab.operators.models import PRESETS, assemble, positive_probability
from retainlab.operators.ranks import prefix_sums
from retainlab.plans import modeling, recipes
from retainlab.plans.intake import founder_intake_job
from retainlab.session import work_path
from retainlab.sources.founders import ID, LABEL, NOMINAL_COLUMNS, STRING_COLUMNS


def risky_answer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of survey answers, ranked by how surely founders who gave both leave.

    Ranks run over pairs of columns and bounds first, so no task sorts all pairs.
    """
    base = work_path(spark, "risky_answer_pairs", uuid.uuid4().hex)
    founders = founder_intake_job(spark, folder, f"{base}/intake").withColumn("_y", (F.lower(LABEL) == "left").cast("int"))
    level_pair_rates(founders, STRING_COLUMNS, "_y").write.parquet(f"{base}/pairs")
    pairs = spark.read.parquet(f"{base}/pairs").withColumns({"_from_top": F.lit(0) - F.round("lower_bound", 9), "_one": F.lit(1)})
    ranked = prefix_sums(pairs, [], ["_from_top", "column_a", "column_b"], [F.col("level_a"), F.col("level_b")], ["_one"], max_offset_rows=pairs.count())
    return ranked.select("column_a", "level_a", "column_b", "level_b", "n", "n_left", "left_rate", "alone_a", "alone_b", "lower_bound",
                         (F.col("_one_before") + 1).cast("int").alias("rank"))


def strongest_reasons(scored: DataFrame, names: list[str], weights: list[float], means: list[float], most: int = 3) -> DataFrame:
    """(founder_id, rank, column_name, contribution, rest, score): the columns that raise the log-odds most.

    ``scored`` has founder_id, score and ``features``. A feature adds its weight times its distance from the mean;
    the indicators of a nominal column ('column=level', side by side) count as one column.
    """
    def column(i: int) -> str:
        head = names[i].split("=", 1)[0]
        return head if head in NOMINAL_COLUMNS else names[i]

    spans = [(name, list(places)) for name, places in groupby(range(len(names)), column)]
    weighted = F.zip_with(vector_to_array("features"), F.lit(weights), lambda x, w: x * w)
    parts = F.array(*[
        F.struct((F.aggregate(F.slice("_weighted", at[0] + 1, len(at)), F.lit(0.0), lambda a, x: a + x) - sum(weights[i] * means[i] for i in at)).alias("contribution"),
                 F.lit(name).alias("column_name")) for name, at in spans])
    ordered = scored.select(ID, "score", weighted.alias("_weighted")).select(ID, "score", F.sort_array(parts, asc=False).alias("_parts"))
    rest = F.aggregate(F.slice("_parts", most + 1, len(spans)), F.lit(0.0), lambda a, p: a + p["contribution"])
    rows = ordered.select(ID, "score", rest.alias("rest"), F.posexplode(F.slice("_parts", 1, most)).alias("_at", "_part"))
    return rows.select(ID, (F.col("_at") + 1).alias("rank"), "_part.column_name", "_part.contribution", "rest", "score")


def risk_reasons_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write, for every unlabelled founder, the three survey columns that raise its risk of leaving most, so that
    a talk can start there. Earlier reasons are replaced."""
    m = modeling.standard_matrix(spark, folder)
    model = tuning.fit_model(PRESETS["logistic"], m.df, len(m.feature_cols))
    means = m.df.select(Summarizer.mean(F.col("features"))).collect()[0][0]
    m.df.unpersist()
    wide, feats = recipes.apply_standard(m.state, modeling.latest_test_rows(spark, folder))
    scored = positive_probability(model, assemble(wide, feats.columns))
    path = out or work_path(spark, "risk_reasons_job", "reasons")
    strongest_reasons(scored, feats.names, model.coefficients.toArray().tolist(), means.toArray().tolist()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

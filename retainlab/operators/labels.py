"""Label resolution: one labelled unit per founder, and per-model votes from label files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retainlab.functions.scales import NEGATIVE_LABEL, POSITIVE_LABEL, label_code

VOTE_MODELS = ["gradient_boosting", "random_forest", "svm", "neural_network"]


def encode_label(df: DataFrame, label: str = "retention_status", out: str = "y") -> DataFrame:
    """Add the 0/1 label: 1 for exactly 'Left', 0 for exactly 'Stayed', else null."""
    return df.withColumn(out, label_code(label))


def latest_labelled(df: DataFrame, id_col: str = "founder_id", time_col: str = "recorded_at",
                    label: str = "retention_status", y: str = "y") -> DataFrame:
    """One row per founder: its latest row with a valid label, 'Left' winning a tie.

    The row is chosen with a single ``max`` over a struct led by (time, y), so the
    choice is a partial aggregate on the founder key and never gathers a group.
    Remaining fields break any further tie, which keeps the choice deterministic.
    """
    lab = encode_label(df, label, y).where(F.col(y).isNotNull())
    rest = [c for c in lab.columns if c not in (id_col, time_col, y)]
    best = lab.groupBy(id_col).agg(F.max(F.struct(time_col, y, *rest)).alias("__r"))
    return best.select(id_col, *[F.col(f"__r.{c}").alias(c) for c in [time_col, y, *rest]]).select(*lab.columns)


def founder_labels(df: DataFrame, id_col: str = "founder_id") -> DataFrame:
    """(founder_id, y) for every founder with a labelled row."""
    return latest_labelled(df.select(id_col, "recorded_at", "retention_status"), id_col).select(id_col, F.col("y").cast("int").alias("y"))


def model_votes(preds: DataFrame, model_col: str = "model", id_col: str = "founder_id",
                label: str = "retention_status", time_col: str = "written_at") -> DataFrame:
    """Per (model, founder): the latest voting row's 0/1 vote ('Left' wins a tie) and row count.

    Every row counts in ``rows``; only exact 'Left' / 'Stayed' rows vote, so
    ``vote`` is null when a model wrote no valid label for the founder.
    """
    code = label_code(label)
    return (preds.groupBy(model_col, id_col)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.max(F.when(code.isNotNull(), F.struct(F.col(time_col), code.alias("v")))).alias("__s"))
            .select(model_col, id_col, "rows", F.col("__s.v").cast("int").alias("vote")))


def majority_vote(votes: DataFrame, id_col: str = "founder_id") -> DataFrame:
    """Per founder with a vote: votes, 'Left' votes and the majority label (a tie gives 'Stayed')."""
    v = votes.where(F.col("vote").isNotNull())
    g = v.groupBy(id_col).agg(F.count(F.lit(1)).cast("int").alias("n_votes"),
                              F.sum("vote").cast("int").alias("n_left"))
    return g.withColumn("retention_status",
                        F.when(F.col("n_left") > F.col("n_votes") - F.col("n_left"), F.lit(POSITIVE_LABEL))
                        .otherwise(F.lit(NEGATIVE_LABEL)))


def align_votes(votes: DataFrame, models: Sequence[str] = VOTE_MODELS, id_col: str = "founder_id") -> DataFrame:
    """Each model's vote side by side per founder, with completeness and repeat flags."""
    g = votes.groupBy(id_col).agg(
        *[F.max(F.when(F.col("model") == m, F.col("vote"))).cast("int").alias(m) for m in models],
        F.max(F.col("rows")).alias("__rows"))
    complete = F.lit(True)
    for m in models:
        complete = complete & F.col(m).isNotNull()
    return g.select(id_col, *models, complete.alias("complete"), (F.col("__rows") > 1).alias("repeated"))


def attach_labels(template: DataFrame, labels: DataFrame, id_col: str = "founder_id",
                  label: str = "retention_status", keep_template: bool = False) -> DataFrame:
    """Fill a labels template by founder id (never by row position).

    ``labels`` has (founder_id, retention_status) with at most one row per id.
    Founders only in ``labels`` are not added. With ``keep_template`` a founder
    without a label keeps the template's own value, otherwise it gets null.
    """
    t = template.select(id_col, F.col(label).alias("__template"))
    joined = t.join(labels.select(id_col, F.col(label).alias("__new")), id_col, "left")
    value = F.coalesce(F.col("__new"), F.col("__template")) if keep_template else F.col("__new")
    return joined.select(id_col, value.alias(label))


def label_faults(preds: DataFrame, template: DataFrame, id_col: str = "founder_id", label: str = "retention_status") -> DataFrame:
    """(model, founder_id, lines, malformed, faults): what is wrong with each founder in each model's labels.

    ``faults`` may hold 'unknown' (not in the template), 'repeated', 'conflicting' (called both 'Left' and
    'Stayed') and 'malformed' (another text or null). A founder that the model never names has one row with
    0 lines and the fault 'missing'.
    """
    left, stayed = F.count_if(F.col(label) == POSITIVE_LABEL), F.count_if(F.col(label) == NEGATIVE_LABEL)
    named = preds.groupBy("model", id_col).agg(F.count("*").alias("lines"), (F.count("*") - left - stayed).alias("malformed"), ((left > 0) & (stayed > 0)).alias("_both"))
    founders = named.groupBy(id_col).agg(F.collect_list(F.struct("model", "lines", "malformed", "_both")).alias("_named"))
    # One row that names all models, so that those missing at a founder can be told.
    models = F.broadcast(preds.agg(F.collect_set("model").alias("_models")))
    all_founders = template.select(id_col, F.lit(True).alias("_listed")).join(founders, id_col, "full").crossJoin(models)
    absent = F.array_except("_models", F.coalesce(F.col("_named.model"), F.array().cast("array<string>")))
    missing = F.transform(F.when(F.col("_listed"), absent), lambda m: F.struct(
        m.alias("model"), F.lit(0).cast("long").alias("lines"), F.lit(0).cast("long").alias("malformed"), F.lit(False).alias("_both")))
    none = F.array().cast(founders.schema["_named"].dataType)
    rows = all_founders.select(id_col, "_listed", F.inline(F.concat(F.coalesce("_named", none), F.coalesce(missing, none))))
    kinds = {"missing": F.col("lines") == 0, "unknown": F.col("_listed").isNull(), "repeated": F.col("lines") > 1,
             "conflicting": F.col("_both"), "malformed": F.col("malformed") > 0}
    return rows.select("model", id_col, "lines", "malformed", F.array_compact(F.array(*[F.when(is_so, F.lit(kind)) for kind, is_so in kinds.items()])).alias("faults"))

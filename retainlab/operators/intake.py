"""Bring a raw founder export into one spelling and one record per founder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from retainlab.functions.scales import LABEL_CODES
from retainlab.functions.tokens import MISSING_TOKENS, null_if_nan
from retainlab.operators.profile import unpivot_levels
from retainlab.sources.founders import ID, LABEL, TIME

#: Characters that are stripped from both ends of a text: space, tab, line breaks, no-break space.
BLANKS = " \t\r\n\u00a0"


def stripped(c: Column | str) -> Column:
    """The text without blanks at its ends; null where only a missing token is left, in any case."""
    text = F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(BLANKS))
    return F.when(~F.lower(text).isin(*sorted({t.lower() for t in MISSING_TOKENS})), text)


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def respellings(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, level, spelling) for every stripped text that another spelling replaces.

    Texts of a column that differ only in case take the spelling with most rows, the smallest of equal ones.
    Texts with a single spelling are left out, so the table grows with the variants and not with the texts.
    """
    counts = unpivot_levels(df, cols).where(F.col("level").isNotNull()).groupBy("column_name", "level").agg(F.count("*").alias("n"))
    spelled = counts.groupBy("column_name", F.lower("level").alias("key")).agg(
        F.min(F.struct((-F.col("n")).alias("n"), "level")).alias("best"), F.collect_list("level").alias("levels"))
    several = spelled.where(F.size("levels") > 1).select("column_name", F.explode("levels").alias("level"), F.col("best.level").alias("spelling"))
    return several.where("level != spelling")


def respell(df: DataFrame, spellings: DataFrame) -> DataFrame:
    """``df`` with the texts of ``respellings`` replaced; Spark broadcasts each column's few rows."""
    for c in text_columns(df):
        changed = spellings.where(F.col("column_name") == c).select(F.col("level").alias("_level"), F.col("spelling").alias("_spelling"))
        df = df.join(changed, F.col(c) == F.col("_level"), "left").withColumn(c, F.coalesce("_spelling", c)).drop("_level", "_spelling")
    return df


def clean_values(df: DataFrame) -> DataFrame:
    """Every text stripped and every NaN null."""
    kinds = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[(stripped(c) if isinstance(t, StringType) else null_if_nan(c) if isinstance(t, DoubleType) else F.col(c)).alias(c)
                       for c, t in kinds.items()])


def refusal(age: str = "founder_age", tenure: str = "years_with_startup") -> Column:
    """Why a raw row can't be used: 'label', 'age' or 'tenure', the first that applies; null for a good row."""
    labels = [x.lower() for x in LABEL_CODES]
    return (F.when(~F.coalesce(F.lower(stripped(LABEL)).isin(*labels), F.lit(False)), "label")
            .when(F.coalesce(F.col(age) < 18, F.lit(True)), "age")
            .when(F.coalesce(F.col(age) - F.col(tenure) < 16, F.lit(True)), "tenure"))


def current_records(df: DataFrame) -> DataFrame:
    """The latest row of each founder; of several, the greatest by columns in table order, null lowest.

    One partial aggregate on the founder key, so no founder's rows are gathered.
    """
    best = df.groupBy(ID).agg(F.max(F.struct(F.col(TIME).alias("_at"), *df.columns)).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in df.columns])

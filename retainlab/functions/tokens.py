"""Missing-value normalisation: raw missing tokens and NaN become SQL NULL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

# Text that exported files use for a missing value, matched exactly (no trimming, case kept).
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "n/a", "None", "<NA>", "#N/A")


def null_if_token(c: Column | str) -> Column:
    """The string column with every exact missing token turned into NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(*MISSING_TOKENS), F.lit(None).cast(StringType())).otherwise(col)


def null_if_nan(c: Column | str) -> Column:
    """The floating column with NaN turned into NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast(DoubleType())).otherwise(col)


def normalise_missing(df: DataFrame, tokens: bool = True) -> DataFrame:
    """Null the missing tokens of every string column and the NaN of every float column.

    Column names, order and types are kept, so the result can replace the input anywhere.
    """
    exprs = []
    for field in df.schema.fields:
        name = field.name
        if isinstance(field.dataType, StringType) and tokens:
            exprs.append(null_if_token(name).alias(name))
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            exprs.append(null_if_nan(name).cast(field.dataType).alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)

"""Feature preparation: vectors, z-scores and label indexing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.operators.stats import moments


def assemble_features(
    df: DataFrame,
    cols: Sequence[str],
    label: str | None = None,
    features: str = "features",
) -> DataFrame:
    """Packs numeric ``cols``, in order, into an ML vector column.

    With ``label`` a double ``label`` column is added beside it. Other
    columns are kept, so results can be joined back by key.
    """
    out = VectorAssembler(inputCols=list(cols), outputCol=features).transform(df)
    if label is not None:
        out = out.withColumn("label", F.col(label).cast("double"))
    return out


def feature_array(cols: Sequence[str]) -> Column:
    """The columns, in order, as an ``array<double>``."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def zscore(c: str, mean: float | None, std: float | None) -> Column:
    """``(c - mean) / std`` with fixed statistics.

    A zero deviation gives NaN (0/0) rather than a division error; unknown
    statistics (an empty table, or one row for the deviation) give NULL.
    """
    if mean is None or std is None:
        return F.lit(None).cast("double")
    if std == 0.0:
        return F.when(F.col(c).isNotNull(), F.lit(float("nan")))
    return (F.col(c) - F.lit(float(mean))) / F.lit(float(std))


def standardize(
    df: DataFrame,
    cols: Sequence[str],
    stats: Mapping[str, tuple[float | None, float | None]] | None = None,
) -> tuple[DataFrame, dict[str, tuple[float | None, float | None]]]:
    """Replaces each column with its z-score using the sample deviation.

    Means and deviations come from one aggregation pass unless ``stats`` is
    given (for example, fitted earlier for a stream). Returns the table and
    the statistics used.
    """
    stats = dict(stats) if stats is not None else moments(df, cols)
    out = df.select(
        *[zscore(c, *stats[c]).alias(c) if c in stats else F.col(c) for c in df.columns]
    )
    return out, stats


def index_labels(
    df: DataFrame, col: str, out: str = "indexed"
) -> tuple[DataFrame, StringIndexerModel]:
    """Maps label text to 0.0, 1.0, ... by falling frequency.

    Equal frequencies are ordered by the text. The fitted model holds the
    label dictionary (``model.labels``); only label counts reach the driver.
    """
    model = StringIndexer(
        inputCol=col, outputCol=out, stringOrderType="frequencyDesc", handleInvalid="error"
    ).fit(df)
    return model.transform(df), model


def decode_labels(df: DataFrame, cols: Mapping[str, str], labels: Sequence[str]) -> DataFrame:
    """Maps label indices back to text with one dictionary, for each
    ``{index column: output column}``."""
    out = df
    for src, dst in cols.items():
        out = IndexToString(inputCol=src, outputCol=dst, labels=list(labels)).transform(out)
    return out

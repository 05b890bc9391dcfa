"""Label encoder: sentiment label strings numbered 0..K-1 alphabetically.

The encoder is a handful of labels, so it lives on the driver as a list and
is applied as literal array lookups: no join, no shuffle, code-generated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# An encoder larger than this is not a set of sentiment classes; refuse it
# rather than pull an unbounded list to the driver.
MAX_CLASSES = 1000

UNKNOWN_POLICIES = ("error", "skip", "keep")


class NothingToLearn(ValueError):
    """The training rows have fewer than two labels or no frequent term."""


@dataclass(frozen=True)
class LabelEncoder:
    labels: tuple

    @property
    def k(self) -> int:
        return len(self.labels)

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(l, i) for i, l in enumerate(self.labels)],
                                     "label string, label_id int")

    def _array(self):
        return F.array(*[F.lit(l) for l in self.labels])

    def encode(self, df: DataFrame, label_col: str = "label", id_col: str = "label_id",
               unknown: str = "error") -> DataFrame:
        """Adds ``id_col``.  Unknown labels (null included): ``error`` fails the
        query, ``skip`` drops the row, ``keep`` gives id K."""
        if unknown not in UNKNOWN_POLICIES:
            raise ValueError(f"unknown must be one of {UNKNOWN_POLICIES}")
        pos = F.coalesce(F.array_position(self._array(), F.col(label_col)), F.lit(0)).cast("int")
        known = pos > 0
        if unknown == "skip":
            return df.filter(known).withColumn(id_col, pos - 1)
        if unknown == "keep":
            return df.withColumn(id_col, F.when(known, pos - 1).otherwise(F.lit(self.k)))
        msg = F.concat(F.lit("label not in encoder: "), F.coalesce(F.col(label_col), F.lit("NULL")))
        return df.withColumn(id_col, F.when(known, pos - 1).otherwise(F.raise_error(msg).cast("int")))

    def decode_col(self, id_col) -> F.Column:
        """Label string for an id column; null for id K or any unknown id."""
        c = F.col(id_col) if isinstance(id_col, str) else id_col
        c = c.cast("int")
        return F.when((c >= 0) & (c < self.k), F.try_element_at(self._array(), c + 1))

    def decode(self, df: DataFrame, id_col: str = "label_id", out_col: str = "decoded") -> DataFrame:
        return df.withColumn(out_col, self.decode_col(id_col))


def fit_label_encoder(train: DataFrame, label_col: str = "label") -> LabelEncoder:
    """Distinct non-null labels of the training rows, sorted by code point.
    Fewer than two classes is an error: there is nothing to learn."""
    rows = (train.select(label_col).where(F.col(label_col).isNotNull()).distinct()
            .limit(MAX_CLASSES + 1).collect())
    labels = sorted(r[0] for r in rows)
    if len(labels) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} distinct labels in column {label_col!r}")
    if len(labels) < 2:
        raise NothingToLearn(f"need at least two classes to train, found {labels}")
    return LabelEncoder(tuple(labels))

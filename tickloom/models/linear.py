"""Scoring and persistence for fitted linear models."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, StringType, StructType

from tickloom.operators.frames import create_small_df
from tickloom.sources.location import Location
from tickloom.sources.tables import KeyedTable

_SCHEMA = StructType().add("term", StringType()).add("coefficient", DoubleType())
_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column. Predicts null if the intercept is ``None``."""

    intercept: float | None
    weights: Mapping[str, float]

    def predict(self) -> Column:
        """Return the prediction as a column expression, so scoring stays in Spark's codegen."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept).cast("double"))

    def save(self, location: Location) -> None:
        """Write the coefficients as a new version of the table at ``location``."""
        terms = [(_INTERCEPT, self.intercept), *self.weights.items()]
        _table(location).replace(
            create_small_df(location.spark, terms, _SCHEMA).coalesce(1)
        )

    @classmethod
    def load(cls, location: Location) -> "LinearModel":
        """Load the latest model saved at ``location``."""
        weights = dict(_table(location).read().collect())
        if not weights:
            raise FileNotFoundError(f"no model is stored at {location.path}")
        return cls(weights.pop(_INTERCEPT), weights)


def _table(location: Location) -> KeyedTable:
    return KeyedTable(location, _SCHEMA, ["term"])

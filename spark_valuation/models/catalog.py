"""A registry of regressors by name, and a wrapper that bundles a fitted model with its preprocessing."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from spark_valuation.models.boosting import BoostedModel, BoostedTrees
from spark_valuation.models.forest import ForestModel, RandomForest
from spark_valuation.models.linear import LeastSquares, LinearModel
from spark_valuation.models.mllib import MllibModel
from spark_valuation.models.tree import DecisionTree, TreeModel
from spark_valuation.operators.metrics import PREDICTION
from spark_valuation.operators.preprocessing import Preprocessing
from spark_valuation.storage import OutputFolder


class Fitted(Protocol):
    def transform(self, df: DataFrame, /) -> DataFrame: ...


class Regressor(Protocol):
    def fit(self, df: DataFrame, /) -> Fitted: ...


LINEAR = "Linear Regression"
TREE = "Decision Tree"
FOREST = "Random Forest"
BOOSTED = "Boosted Trees"
REGRESSORS: dict[str, Regressor] = {
    LINEAR: LeastSquares(),
    TREE: DecisionTree(),
    FOREST: RandomForest(),
    BOOSTED: BoostedTrees(),
}
_MODEL_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (LinearModel, TreeModel, ForestModel, BoostedModel, MllibModel)
}


def serialize_settings(regressor: Regressor) -> str:
    """Serialize a regressor's settings to a string that is the same for identically configured regressors."""
    if not isinstance(regressor, Estimator):
        return repr(regressor)
    # MLlib's default seeds vary between processes, so include only explicitly set params.
    explicit_params = {
        param.name: regressor.getOrDefault(param)
        for param in regressor.params
        if regressor.isSet(param)
    }
    return f"{type(regressor).__name__}({explicit_params})"


@dataclass(frozen=True)
class PriceModel:
    name: str
    preprocessing: Preprocessing
    model: Fitted

    def predict(self, homes_df: DataFrame) -> DataFrame:
        """Add a `prediction` column to enriched, unencoded homes, leaving the input columns unchanged."""
        encoded_df = self.preprocessing.transform(
            homes_df.withColumn("_home", struct("*"))
        )
        return self.model.transform(encoded_df).select("_home.*", PREDICTION)

    def save(self, folder: OutputFolder) -> None:
        model = MllibModel(self.model) if isinstance(self.model, Model) else self.model
        self.preprocessing.save(folder.subfolder("preprocessing"))
        model.save(folder.subfolder("model"))
        folder.write_settings(
            "manifest", {"name": self.name, "type": type(model).__name__}
        )

    @staticmethod
    def is_saved(folder: OutputFolder) -> bool:
        """Check for the manifest, which is written last and so marks a complete save."""
        return folder.has("manifest")

    @classmethod
    def load(cls, folder: OutputFolder) -> PriceModel:
        manifest = folder.read_settings("manifest")
        model = _MODEL_TYPES[manifest["type"]].load(folder.subfolder("model"))
        return cls(
            manifest["name"],
            Preprocessing.load(folder.subfolder("preprocessing")),
            model,
        )

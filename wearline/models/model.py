"""A fitted RUL model bundled with the preprocessing and settings needed for inference."""

import json
from dataclasses import asdict, dataclass, fields
from functools import partial

import numpy as np
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from wearline.models.settings import FEATURE_VECTOR_COL, SETTINGS_BY_KIND, Settings
from wearline.operators.scaling import FeatureScale, Scaler
from wearline.session import run_concurrently, create_small_dataframe
from wearline.sources import filesystem

TOP_FEATURES = 5


class NoTrainingRowsError(ValueError):
    """Raised when a model fitted on no rows would replace a saved model."""


def build_feature_vector(scaler: Scaler) -> Column:
    """Build the imputed, standardized feature vector. The metadata avoids a Spark job to infer its size."""
    metadata = {"ml_attr": {"num_attrs": len(scaler.scales)}}
    return array_to_vector(scaler.standardized_array()).alias(
        FEATURE_VECTOR_COL, metadata=metadata
    )


@dataclass(frozen=True)
class RulModel:
    """A fitted tree ensemble with its ordered features and their imputation and scaling parameters.

    The trees are split evenly across one or more Spark models, the ``members``, whose predictions are averaged. A
    model fitted on no rows has no members: its predictions are null and its feature importances are 0.
    """

    scaler: Scaler
    settings: Settings
    members: tuple[Model, ...]

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_rul``, imputing null features with their training mean."""
        prediction_cols = [f"_vote_{index}" for index in range(len(self.members))]
        scored = df.select("*", build_feature_vector(self.scaler))
        for member, prediction_col in zip(self.members, prediction_cols):
            scored = member.transform(scored).withColumnRenamed(
                member.getPredictionCol(), prediction_col
            )
        mean = expr(
            f"({' + '.join(prediction_cols)}) / {len(prediction_cols)}"
            if prediction_cols
            else "double(null)"
        )
        return scored.withColumn("predicted_rul", mean).drop(
            FEATURE_VECTOR_COL, *prediction_cols
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the squared error reduction, in descending order. Ties keep model order."""
        totals = sum(
            (member.featureImportances.toArray() for member in self.members),
            np.zeros(len(self.features)),
        )
        normalized = zip(self.features, (totals / (totals.sum() or 1.0)).tolist())
        return dict(sorted(normalized, key=lambda item: -item[1]))

    def importance_table(self, spark: SparkSession) -> DataFrame:
        records = [
            (
                feature,
                self.features.index(feature) + 1,
                importance,
                rank,
                rank <= TOP_FEATURES,
            )
            for rank, (feature, importance) in enumerate(
                self.importances().items(), start=1
            )
        ]
        schema = "feature string, feature_no int, importance double, importance_rank int, in_top_five boolean"
        return create_small_dataframe(spark, records, schema)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a new version in ``folder``. Readers see the previous version until the write commits."""
        version = max(filesystem.list_commit_ids(spark, folder), default=0) + 1
        if version > 1 and not self.members:
            raise NoTrainingRowsError(
                f"there were no labelled rows to train on, so the model in {folder} stays"
            )
        version_dir = f"{folder}/version={version}"
        members = {
            f"trees_{index}": member
            for index, member in enumerate(self.members, start=1)
        }
        run_concurrently(
            spark,
            *(
                partial(member.write().overwrite().save, f"{version_dir}/{name}")
                for name, member in members.items()
            ),
        )
        manifest = {
            "kind": self.settings.kind,
            "settings": asdict(self.settings),
            "members": list(members),
            "features": [asdict(scale) for scale in self.scaler.scales],
        }
        filesystem.write_text(
            spark, f"{version_dir}/manifest.json", json.dumps(manifest, indent=2)
        )
        filesystem.commit(spark, folder, version)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RulModel":
        versions = filesystem.list_commit_ids(spark, folder)
        if not versions:
            raise FileNotFoundError(f"no model has been saved in {folder}")
        version_dir = f"{folder}/version={versions[-1]}"
        manifest = json.loads(
            filesystem.read_text(spark, f"{version_dir}/manifest.json")
        )
        settings_cls = SETTINGS_BY_KIND[manifest["kind"]]
        field_names = {field.name for field in fields(settings_cls)}
        settings = settings_cls(
            **{
                name: value
                for name, value in manifest["settings"].items()
                if name in field_names
            }
        )
        scaler = Scaler(tuple(FeatureScale(**scale) for scale in manifest["features"]))
        load_tasks = [
            partial(settings.model_class.load, f"{version_dir}/{name}")
            for name in manifest["members"]
        ]
        return cls(scaler, settings, tuple(run_concurrently(spark, *load_tasks)))

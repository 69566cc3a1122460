"""Model bundles, which package everything needed for scoring: a model, its alert threshold and its metadata."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, fields
from datetime import UTC, datetime
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.sql import double
from swipewatch.models.estimators import FittedPipeline
from swipewatch.models.forest import Forest
from swipewatch.models.linear import LinearModel
from swipewatch.schema import FEATURE_NAMES
from swipewatch.sources.stored import CommitLog

Model = LinearModel | Forest | FittedPipeline

_LARGE_FIELDS = ("model", "sources")


class BundleNotFound(FileNotFoundError):
    """Raised when no saved model matches the requested type or version."""


@dataclass(frozen=True)
class Bundle:
    """A model and its metadata. ``run_id`` and ``dataset_fingerprint`` identify the training run and its cleaned data.

    ``sources`` has one row per source file, with the file's SHA-256 as ``fingerprint``.
    """

    model: Model
    threshold: float
    model_name: str
    model_type: str
    model_version: str
    trained_at: datetime
    run_id: str | None = None
    dataset_fingerprint: str | None = None
    feature_columns: tuple[str, ...] = FEATURE_NAMES
    validation_pr_auc: float | None = None
    sources: DataFrame | None = None

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add ``fraud_probability``, ``predicted_class`` (1 at or above the threshold) and ``model_version``."""
        return self.model.with_probability(transactions).withColumns(
            {
                "predicted_class": F.expr(
                    f"int(fraud_probability >= {double(self.threshold)})"
                ),
                "model_version": F.lit(self.model_version),
            }
        )

    def release(self) -> None:
        """Release the model's resources on the executors. The model remains usable."""
        if isinstance(self.model, Forest):
            self.model.release()

    def info(self) -> dict[str, Any]:
        """Return all fields except ``model`` and ``sources`` as a JSON-serializable dict."""
        metadata = {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.name not in _LARGE_FIELDS
        }
        return {**metadata, "trained_at": self.trained_at.isoformat()}


def local_version(trained_at: datetime) -> str:
    """Return a version string for a bundle that has no registry-assigned version."""
    return f"local-{trained_at.astimezone(UTC).isoformat()}"


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> None:
    """Save ``bundle`` as the latest version at ``path``. Earlier bundles can still be loaded by version."""
    model = bundle.model

    def write_artifacts(folder: str) -> None:
        if isinstance(model, Forest):
            model.nodes.write.parquet(folder)
        elif isinstance(model, FittedPipeline):
            model.stages.save(folder)
        else:
            commit_log.files.write_text(
                f"{folder}/coefficients.json", json.dumps(asdict(model))
            )
        if bundle.sources is not None:
            bundle.sources.write.parquet(f"{folder}-sources")

    commit_log = CommitLog(spark, path)
    layout = {"form": type(model).__name__, "has_sources": bundle.sources is not None}
    commit_log.add(write_artifacts, json.dumps(layout | bundle.info()))


def load_bundle(spark: SparkSession, path: str, version: str | None = None) -> Bundle:
    """Load the bundle with the given ``version`` from ``path``, defaulting to the latest."""
    commit_log = CommitLog(spark, path)
    for commit in commit_log.newest_first():
        metadata = json.loads(commit_log.note(commit))
        if version not in (None, metadata["model_version"]):
            continue
        class_name = metadata.pop("form")
        if class_name == Forest.__name__:
            model = Forest(spark.read.parquet(commit.folder))
        elif class_name == FittedPipeline.__name__:
            model = FittedPipeline(PipelineModel.load(commit.folder))
        else:
            model = LinearModel(
                **json.loads(
                    commit_log.files.read_text(f"{commit.folder}/coefficients.json")
                )
            )
        metadata["trained_at"] = datetime.fromisoformat(metadata["trained_at"])
        metadata["feature_columns"] = tuple(metadata["feature_columns"])
        if metadata.pop("has_sources", False):
            metadata["sources"] = spark.read.parquet(f"{commit.folder}-sources")
        return Bundle(model, **metadata)
    raise BundleNotFound(
        f"No model bundle{f' of version {version}' if version else ''} at {path}"
    )

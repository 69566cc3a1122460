"""Model bundles published as tables: one row per version, plus a node table for forests."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from swipewatch.models.bundle import Bundle, BundleNotFound
from swipewatch.models.estimators import LOGISTIC_REGRESSION
from swipewatch.models.forest import Forest
from swipewatch.models.linear import LinearModel
from swipewatch.sources.files import HadoopFileSystem
from swipewatch.sources.tables import SCHEMAS, read_table, get_table_path

# Legacy bundles with no recorded model type are all of this type.
DEFAULT_MODEL_TYPE = LOGISTIC_REGRESSION

_IS_LINEAR = "intercept IS NOT NULL AND centers IS NOT NULL AND scales IS NOT NULL AND weights IS NOT NULL"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Catalog:
    """Published model bundles. The newest is the most recently trained; ties go to the highest version string."""

    bundles: DataFrame
    nodes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Catalog:
        """Load the catalog from the ``model_bundles`` and ``forest_nodes`` tables."""
        return cls(
            read_table(spark, data_dir, "model_bundles"),
            read_table(spark, data_dir, "forest_nodes"),
        )

    def linear(self, count: int) -> list[Bundle]:
        """Return up to ``count`` linear bundles, newest first."""
        return [
            self._as_linear(row)
            for row in _sort_newest_first(self.bundles.filter(_IS_LINEAR)).take(count)
        ]

    def newest_linear(self) -> Bundle:
        """Return the newest bundle with a complete set of coefficients."""
        for bundle in self.linear(1):
            return bundle
        raise BundleNotFound("The catalog has no linear model.")

    def newest_forest(self) -> Bundle:
        """Return the newest bundle that has forest nodes."""
        for row in _sort_newest_first(self._forests()).take(1):
            return self._as_forest(row)
        raise BundleNotFound("The catalog has no forest.")

    def __iter__(self) -> Iterator[Bundle]:
        """Yield every bundle usable for scoring. A bundle with both coefficients and nodes is treated as linear."""
        yield from map(
            self._as_linear,
            _with_epoch_time(self.bundles.filter(_IS_LINEAR)).toLocalIterator(),
        )
        yield from map(
            self._as_forest,
            _with_epoch_time(
                self._forests().filter(f"NOT ({_IS_LINEAR})")
            ).toLocalIterator(),
        )

    def _forests(self) -> DataFrame:
        return self.bundles.join(
            self.nodes.select("model_version"), "model_version", "left_semi"
        )

    def _as_linear(self, row: Row) -> Bundle:
        return _bundle_from_row(
            row, LinearModel(row.intercept, row.centers, row.scales, row.weights)
        )

    def _as_forest(self, row: Row) -> Bundle:
        return _bundle_from_row(
            row, Forest(self.nodes.filter(F.col("model_version") == row.model_version))
        )


def publish_bundle(spark: SparkSession, bundle: Bundle, data_dir: str) -> None:
    """Add a linear model or a forest to the catalog in ``data_dir``, unless its version already exists.

    The nodes are written first, so a forest is never listed without them.
    """
    model, fs = bundle.model, HadoopFileSystem(spark)
    if not isinstance(model, (LinearModel, Forest)):
        raise ValueError("The catalog holds only linear models and forests.")
    coefficients = asdict(model) if isinstance(model, LinearModel) else {}
    entry = {**bundle.info(), "trained_at": bundle.trained_at, **coefficients}
    nodes = spark.createDataFrame([], SCHEMAS["forest_nodes"])
    if isinstance(model, Forest):
        nodes = model.nodes.select(
            F.lit(bundle.model_version).alias("model_version"), "*"
        )
    tables = {
        "forest_nodes": nodes,
        "model_bundles": spark.createDataFrame([entry], SCHEMAS["model_bundles"]),
    }
    for name, df in tables.items():
        path = get_table_path(data_dir, name)
        matches_version = F.col("model_version") == bundle.model_version
        if (
            not fs.any_name(path)
            or read_table(spark, data_dir, name).filter(matches_version).isEmpty()
        ):
            df.write.parquet(path, mode="append")


def _with_epoch_time(bundles: DataFrame) -> DataFrame:
    """Add the training time as epoch microseconds, because collected timestamps use the driver's local time zone."""
    return bundles.selectExpr("*", "unix_micros(trained_at) AS trained_micros")


def _sort_newest_first(bundles: DataFrame) -> DataFrame:
    return _with_epoch_time(bundles).orderBy(
        F.desc("trained_at"), F.desc("model_version")
    )


def _bundle_from_row(row: Row, model: LinearModel | Forest) -> Bundle:
    return Bundle(
        model=model,
        threshold=row.threshold,
        model_name=row.model_name,
        model_type=DEFAULT_MODEL_TYPE if row.model_type is None else row.model_type,
        model_version=row.model_version,
        trained_at=_EPOCH + timedelta(microseconds=row.trained_micros),
        run_id=row.run_id,
        dataset_fingerprint=row.dataset_fingerprint,
        feature_columns=tuple(row.feature_columns),
    )

"""Test run tracking, model versioning and champion promotion."""

from swipewatch.jobs.tracking import Registry
from swipewatch.operators import registry
from swipewatch.plans import registry_sql
from swipewatch.sources.tables import read_table
from tests.support import (
    START,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_rows,
)


def run(training_id, pr_auc=0.5, eligible=True, **overrides):
    return {
        "training_id": training_id,
        "model_type": "random_forest",
        "model_name": "m",
        "run_id": f"run-{training_id}",
        "trained_at": START,
        "threshold": 0.5,
        "validation_pr_auc": pr_auc,
        "validation_f1": 0.5,
        "validation_precision": 0.2,
        "validation_recall": 0.8 if eligible else 0.79,
        **overrides,
    }


def test_promotes_only_eligible_versions_that_match_or_beat_champion(
    spark, many_blocks
):
    candidates = [
        (0.95, False),
        (0.7, True),
        (0.9, False),
        (0.7, True),
        (0.6, True),
        (0.8, True),
    ]
    runs = [run(10 * i, *candidate) for i, candidate in enumerate(candidates)]
    # An untracked best run gets no version, and the tracked runner-up is not registered in its place.
    runs += [
        run(15, 0.99, run_id=None),
        run(15, 0.98, model_type="logistic_regression"),
    ]
    history_df = registry.build_champion_history(
        registry.select_best_runs(make_df(spark, "training_runs", runs))
    )
    assert sorted(
        collect_rows(
            history_df.select(
                "model_version", "score_to_beat", "promoted", "champion_version"
            )
        )
    ) == [
        (1, -1.0, False, None),
        (2, -1.0, True, 2),
        (3, 0.7, False, 2),
        (4, 0.7, True, 4),
        (5, 0.7, False, 4),
        (6, 0.7, True, 6),
    ]


def test_incremental_registration_matches_full_load(spark, data_dir, tmp_path):
    runs_df = read_table(spark, data_dir, "training_runs")
    (median_trained_at,) = runs_df.selectExpr(
        "median(unix_seconds(trained_at))"
    ).first()
    for batch_df in (
        runs_df.filter(f"unix_seconds(trained_at) < {median_trained_at}"),
        runs_df,
    ):
        assert not Registry(spark, tmp_path).register(batch_df).isEmpty()
    assert Registry(spark, tmp_path).register(runs_df).isEmpty()
    assert_matches_sql(
        Registry(spark, tmp_path).aliases.read(), registry_sql.MODEL_STANDINGS, data_dir
    )


def test_aliases_recover_after_partial_registration(spark, tmp_path):
    model_registry = Registry(spark, tmp_path)
    runs_df = make_df(spark, "training_runs", [run(1)])
    model_registry.versions.append(
        registry.assign_versions(registry.select_best_runs(runs_df))
    )
    model_registry.register(runs_df)
    assert collect_rows(model_registry.aliases.read()) == [("m", 1, 1, 1, "run-1", 0.5)]


def test_run_logging_is_idempotent_and_skips_oversized_params(spark, tmp_path):
    values = {"type": "x", "none": None, "long": "x" * 250, "wide": "😀" * 249}
    params = [
        {"param_name": name, "param_value": value} for name, value in values.items()
    ]
    runs_df = make_df(
        spark, "training_runs", [run(1, params=params), run(2, run_id=None)]
    )
    model_registry = Registry(spark, tmp_path)
    model_registry.log_runs(runs_df)
    model_registry.log_runs(runs_df)
    assert_same_rows(
        model_registry.entries.read()
        .filter("kind = 'param'")
        .select("entry_name", "param_value"),
        [
            ("model_type", "random_forest"),
            ("model_none", "None"),
            ("model_wide", values["wide"]),
        ],
    )
    assert model_registry.entries.read().filter("kind = 'metric'").count() == 5

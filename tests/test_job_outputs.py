"""Test the validation, output tables and reports of the cleaning and analysis jobs."""

from types import SimpleNamespace

import pytest

from tests.helpers import (
    read_csv_rows,
    read_json,
    read_rows,
    collect_as_dicts,
    write_rows,
)
from txnrisk import cli
from txnrisk.operators.fraud_rates import class_balance
from txnrisk.operators.profiling import ColumnRoles, profile_table
from txnrisk.plans import analysis, cleaning
from txnrisk.sources.schemas import SchemaError
from txnrisk.sources.tables import read_table
from txnrisk.sources.workspace import materialize, get_shared_dir


@pytest.mark.parametrize("strategy", ["impute", "drop"])
def test_report_row_counts_reconcile_and_rerun_overwrites_table(
    spark, small_dir, awkward_dir, tmp_path, strategy
):
    cleaning.preprocess_purchases(spark, small_dir, tmp_path, strategy)
    processed = collect_as_dicts(
        cleaning.preprocess_purchases(spark, awkward_dir, tmp_path, strategy)
    )
    report = read_json(tmp_path, "purchases_report")
    assert (
        report["rows_out"]
        == len(processed)
        == len(read_rows(tmp_path, "processed_purchases"))
    )
    assert report["rows_out"] + report["repeats_removed"] + report[
        "dropped_incomplete"
    ] == len(read_rows(awkward_dir, "purchases"))
    assert (report["dropped_incomplete"] > 0) == (strategy == "drop")
    assert report["countries_found"] == len({row["country"] for row in processed})


@pytest.mark.parametrize(
    "job", [cleaning.preprocess_purchases, cleaning.preprocess_cards]
)
def test_rejects_unknown_strategy(spark, awkward_dir, job):
    with pytest.raises(ValueError, match="Unknown strategy"):
        job(spark, awkward_dir, strategy="guess")


def test_rejects_missing_columns_and_type_mismatches(spark, small_dir, tmp_path):
    payments_df = read_table(spark, small_dir, "card_payments")
    payments_df.drop("v3").write.parquet(
        str(tmp_path / "narrow" / "card_payments.parquet")
    )
    payments_df.withColumn("amount", payments_df.amount.cast("string")).write.parquet(
        str(tmp_path / "text" / "card_payments.parquet")
    )
    with pytest.raises(SchemaError, match="lacks the columns v3"):
        cleaning.preprocess_cards(spark, tmp_path / "narrow")
    with pytest.raises(SchemaError, match="amount is string, not double"):
        cleaning.preprocess_cards(spark, tmp_path / "text")


def test_jobs_handle_empty_tables(spark, tmp_path):
    for table in ("purchases", "ip_ranges", "card_payments"):
        write_rows(tmp_path / f"{table}.parquet", table, [])
    (summary,) = collect_as_dicts(analysis.combined_fraud_analysis(spark, tmp_path))
    assert (
        summary["total_transactions"],
        summary["overall_fraud_rate"],
        summary["top_country"],
    ) == (0, None, None)
    pairs = collect_as_dicts(analysis.card_correlation_matrix(spark, tmp_path))
    assert [(row["pair_count"], row["correlation"]) for row in pairs] == [
        (0, None)
    ] * 465
    assert all(
        row["all_missing"]
        for row in collect_as_dicts(cleaning.null_profile(spark, tmp_path))
    )


def test_report_counts_validation_errors(spark, awkward_dir, tmp_path):
    errors_df = cleaning.validate_purchases(spark, awkward_dir, tmp_path)
    counts = read_json(tmp_path, "problem_counts")
    assert len(counts) == 6 and sum(counts.values()) == errors_df.count()


def test_combined_analysis_writes_csv_reports(spark, awkward_dir, tmp_path):
    (summary,) = collect_as_dicts(
        analysis.combined_fraud_analysis(spark, awkward_dir, tmp_path)
    )
    assert (
        int(read_csv_rows(tmp_path, "summary")[0]["total_transactions"])
        == summary["total_transactions"]
    )
    for report in ("geolocation_summary", "country_analysis"):
        countries = [row["country"] for row in read_csv_rows(tmp_path, report)]
        assert (len(countries), countries[0]) == (
            summary["country_count"],
            summary["top_country"],
        )
    assert (
        len(read_csv_rows(tmp_path, "card_amounts")),
        len(read_csv_rows(tmp_path, "card_amount_bands")),
    ) == (1, 6)


def test_profile_outputs_depend_on_available_columns(spark, awkward_dir, tmp_path):
    analysis.profile_datasets(spark, awkward_dir, tmp_path)
    output_tables = {
        dataset: {path.stem for path in (tmp_path / dataset).glob("*.parquet")}
        for dataset in ("purchases", "cards")
    }
    assert output_tables["cards"] == {
        "class_distribution",
        "amount_by_class",
        "label_correlations",
    }
    fraud_rate_tables = {
        f"fraud_by_{key}"
        for key in ("hour", "weekday", "day_of_month", "month", "country")
    }
    assert output_tables["purchases"] == output_tables["cards"] | fraud_rate_tables


def test_detects_column_roles_by_name_and_requires_label(spark):
    df = spark.range(4).selectExpr(
        "id AS Time",
        "id * 1.5D AS Amount",
        "int(id % 2) AS Class",
        "'x' AS card_country",
    )
    assert ColumnRoles.detect(df) == ColumnRoles(
        label="Class", amount="Amount", time=None, country="card_country"
    )
    assert profile_table(df, "cards")["fraud_by_country"].first().fraud_rate == 50
    for analysis_fn in (profile_table, class_balance):
        with pytest.raises(SchemaError, match="class"):
            analysis_fn(df.drop("Class"), "cards")


def test_checkpoint_dir_stores_intermediate_results_and_is_required_on_cluster(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )
    # Stub a cluster session with no checkpoint directory configured.
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_cli_runs_job_with_options(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "top_countries_by_volume",
            awkward_dir,
            "--count",
            "3",
            "--result-dir",
            str(tmp_path),
        ]
    )
    assert sorted(
        row["rank"] for row in read_rows(tmp_path, "top_countries_by_volume")
    ) == [1, 2, 3]

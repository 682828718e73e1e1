"""Streaming jobs that ingest, enrich, aggregate and score payments.

No job sets a watermark, so late data is never dropped. Results match those of the batch jobs regardless of
arrival order, micro-batch boundaries or restarts. A job stops after processing all available data, unless
it is given a trigger `interval` at which to poll for new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.functions.numeric import flag
from txnrisk.functions.sql import literal, named_columns, with_columns
from txnrisk.functions.times import seconds_between
from txnrisk.models.store import load_forest
from txnrisk.operators import fraud_rates, row_features, user_features
from txnrisk.operators.metrics import DECISION_THRESHOLD
from txnrisk.operators.skew import fits_broadcast
from txnrisk.plans.geolocation import load_geolocator
from txnrisk.session import run_concurrently
from txnrisk.sources.batch_table import BatchTable
from txnrisk.sources.export_lines import OK, parse_lines
from txnrisk.sources.schemas import CSV_LINES_SCHEMA, PURCHASE_CSV_SCHEMA
from txnrisk.sources.workspace import resolve_job_dir
from txnrisk.streaming.runner import StreamRunner, read_input_stream

SECONDS_PER_DAY = 86_400
ALERT_SCHEMA = (
    "txn_id BIGINT, user_id BIGINT, purchase_time TIMESTAMP_NTZ, previous_txn_id BIGINT, "
    "gap_seconds DOUBLE, is_rapid_transaction INT"
)


def stream_ingest_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Parse incoming CSV lines, appending deduplicated records to `purchases` and invalid lines to `quarantine`."""
    runner = StreamRunner(
        resolve_job_dir(spark, output_dir, "stream_ingest_purchases"), interval
    )
    parsed_df = parse_lines(
        read_input_stream(spark, data_dir, "purchase_csv_lines"), PURCHASE_CSV_SCHEMA
    )
    # Add zero to normalize -0.0 to 0.0, since the state store compares keys by their bytes.
    valid_df = with_columns(
        parsed_df.filter(f"status = '{OK}'").select(*PURCHASE_CSV_SCHEMA.names),
        purchase_value="purchase_value + 0D",
    )
    invalid_df = parsed_df.filter(f"status != '{OK}'").select(
        *CSV_LINES_SCHEMA.names, "status"
    )
    purchases, _ = run_concurrently(
        spark,
        lambda: runner.append(valid_df.dropDuplicates(), "purchases"),
        lambda: runner.append(invalid_df.dropDuplicates(["line_id"]), "quarantine"),
    )
    return purchases


def stream_enrich_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Add country, calendar and signup features to incoming purchases and append them to `enriched_purchases`."""
    geolocated_df = load_geolocator(spark, data_dir).locate(
        read_input_stream(spark, data_dir, "purchases")
    )
    enriched_df = geolocated_df.select(
        *("txn_id", "user_id", "purchase_time", "ip_integer", "country"),
        *named_columns(
            **row_features.CALENDAR_FEATURES, **row_features.SIGNUP_FEATURES
        ),
    )
    runner = StreamRunner(
        resolve_job_dir(spark, output_dir, "stream_enrich_purchases"), interval
    )
    return runner.append(enriched_df, "enriched_purchases")


def stream_country_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each country's daily fraud rate and high-risk flag into `country_risk`."""
    geolocated_df = load_geolocator(spark, data_dir).locate(
        read_input_stream(spark, data_dir, "purchases")
    )
    rates_df = fraud_rates.fraud_counts_by(
        geolocated_df,
        fraud_rates.ROUNDED_RATE,
        purchase_date="date(purchase_time)",
        country="country",
    )
    flagged_df = with_columns(
        rates_df, is_high_risk=f"fraud_rate > {literal(fraud_rates.HIGH_RISK_RATE)}"
    )
    runner = StreamRunner(
        resolve_job_dir(spark, output_dir, "stream_country_risk"), interval
    )
    return runner.upsert(flagged_df, "country_risk", "purchase_date", "country")


def stream_user_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each user's purchase count, purchase frequency, spending and device count into `user_profiles`.

    State is one small row per user and one per user-device pair, so a user with millions of devices is
    distributed across tasks instead of being collected into a single set.
    """
    purchases = read_input_stream(spark, data_dir, "purchases").filter(
        "user_id IS NOT NULL"
    )
    user_devices_df = (
        purchases.filter("device_id IS NOT NULL")
        .select("user_id", "device_id")
        .dropDuplicates()
    )
    spending_df = purchases.select("user_id", "purchase_time", "purchase_value")
    events_df = spending_df.unionByName(user_devices_df, allowMissingColumns=True)
    count_exprs = {
        "purchases": "count_if(device_id IS NULL)",
        "devices": "count(device_id)",
    }
    feature_exprs = user_features.FREQUENCY_FEATURES | user_features.behavior_features(
        None
    )
    output_columns = (
        "total_transactions",
        "first_transaction",
        "last_transaction",
        "transactions_per_day",
        "total_purchase_value",
        "avg_purchase_value",
        "std_purchase_value",
        "user_device_count",
        "is_multi_device_user",
    )
    profiles_df = user_features.aggregate_by_user(
        events_df,
        user_features.ACTIVITY_AGGREGATES
        | user_features.SPENDING_AGGREGATES
        | count_exprs,
    ).select(
        "user_id",
        *named_columns(**{name: feature_exprs[name] for name in output_columns}),
    )
    runner = StreamRunner(
        resolve_job_dir(spark, output_dir, "stream_user_profiles"), interval
    )
    return runner.upsert(profiles_df, "user_profiles", "user_id")


def _slot_to_day_expr(slot: str) -> str:
    return f"int(floor({slot} * {user_features.BURST_SECONDS} / {SECONDS_PER_DAY}))"


def get_history_near_arrivals(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the historical purchases needed to recompute the alerts affected by a micro-batch.

    Time is bucketed into slots of `BURST_SECONDS`, the largest gap that triggers an alert. A new purchase
    can only affect alerts in its own slot and the next, and their preceding purchases are no earlier than
    the previous slot. Only the day partitions containing these slots are read.
    """
    nearby_slots_df = batch_df.selectExpr(
        "user_id", "explode(sequence(slot - 1, slot + 1)) AS slot"
    )
    partition_days = nearby_slots_df.selectExpr(
        f"collect_set({_slot_to_day_expr('slot')})"
    ).first()[0]
    join_keys_df = (
        F.broadcast(nearby_slots_df.distinct())
        if fits_broadcast(nearby_slots_df)
        else nearby_slots_df.distinct()
    )
    return history_df.filter(F.col("day").isin(partition_days)).join(
        join_keys_df, ["user_id", "slot"], "left_semi"
    )


def _detect_burst_alerts(purchases: DataFrame) -> DataFrame:
    gaps_df = user_features.with_time_gaps(user_features.user_timelines(purchases))
    return with_columns(
        gaps_df.filter(f"gap_seconds <= {user_features.BURST_SECONDS}"),
        previous_txn_id="previous.txn_id",
        is_rapid_transaction=flag(f"gap_seconds <= {user_features.RAPID_SECONDS}"),
    )


def stream_burst_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert purchases made within five minutes of the same user's previous purchase into `burst_alerts`.

    A late-arriving purchase is ordered by event time and can change the next purchase's alert, so past
    purchases are stored in a narrow `history` table partitioned by day. Gaps can only shrink, so alerts
    never need to be retracted.
    """
    runner = StreamRunner(
        resolve_job_dir(spark, output_dir, "stream_burst_alerts"), interval
    )
    epoch_seconds_expr = seconds_between("TIMESTAMP_NTZ '1970-01-01'", "purchase_time")
    purchases = (
        read_input_stream(spark, data_dir, "purchases")
        .filter("user_id IS NOT NULL AND purchase_time IS NOT NULL")
        .select(
            "txn_id",
            "user_id",
            "purchase_time",
            *named_columns(
                slot=f"floor({epoch_seconds_expr} / {user_features.BURST_SECONDS})"
            ),
        )
    )
    purchases = with_columns(purchases, day=_slot_to_day_expr("slot"))
    history_table = BatchTable(
        spark, f"{runner.folder}/history", purchases.schema, partition_by=("day",)
    )
    alerts_table = BatchTable(
        spark, f"{runner.folder}/burst_alerts", StructType.fromDDL(ALERT_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        history_table.append_compacted(batch_df, batch_no)
        affected_df = batch_df
        if batch_no:
            affected_df = batch_df.unionByName(
                get_history_near_arrivals(
                    history_table.compacted_before(batch_no), batch_df
                )
            )
        alerts_table.upsert(_detect_burst_alerts(affected_df), batch_no, "txn_id")

    runner.for_each_batch(purchases, process_batch, "burst_alerts")
    return alerts_table.latest("txn_id")


def stream_card_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming card payments with the saved forest model and append predicted fraud to `card_alerts`."""
    payments_df = read_input_stream(spark, data_dir, "card_payments")
    probability = load_forest(spark, data_dir).probability(payments_df)
    scored_df = payments_df.select(
        "txn_id", "time_seconds", "amount", probability.alias("probability")
    )
    alerts_df = scored_df.filter(f"probability > {literal(DECISION_THRESHOLD)}")
    runner = StreamRunner(
        resolve_job_dir(spark, output_dir, "stream_card_alerts"), interval
    )
    return runner.append(alerts_df, "card_alerts")

"""Test the outputs and rerun behaviour of ingestion, import, export and merge jobs."""

import csv
import io
from datetime import datetime

import pytest
from hypothesis import strategies as st
from txnrisk.plans.geolocation import geolocate_purchases
from txnrisk.plans.importing import import_table
from txnrisk.sources.schemas import MEASUREMENTS, PURCHASE_CSV_SCHEMA

# Alphabet for synthetic text: characters that CSV readers and writers often mishandle.
SPECIAL_CHARS = "a ,\"\\'#\t\0é🎁\ufeff"


def text_pairs(alphabet):
    return st.lists(
        st.tuples(st.text(alphabet, max_size=6), st.text(alphabet, max_size=6)),
        min_size=150,
        max_size=200,
    )


def test_imports_plain_csv_with_numeric_ip_addresses(spark, tmp_path):
    # Synthetic purchases, IP ranges and a card payment in an external tool's format.
    purchase_template = (
        "7,2020-01-02 03:04:05,2020-02-03 04:05:06,34,DEVICE,search,Kestrix,F,39,{},0\n"
    )
    (tmp_path / "bought.csv").write_text(
        ",".join(PURCHASE_CSV_SCHEMA.names)
        + "\n"
        + purchase_template.format("16777300.79")
        + purchase_template.format("1.0.1.5")
    )
    (tmp_path / "ranges.csv").write_text(
        "lower_bound_ip_address,upper_bound_ip_address,country\n16777216.0,16777471,First\n1.0.0.0,1.0.9.0,Second\n"
    )
    (tmp_path / "paid.csv").write_text(
        f"Time,{','.join(MEASUREMENTS).upper()},Amount,Class\n" + "1.5," * 30 + '"1"\n'
    )
    data_dir = str(tmp_path / "data")
    purchases_df = import_table(
        spark, data_dir, "purchases", str(tmp_path / "bought.csv")
    )
    import_table(spark, data_dir, "ip_ranges", str(tmp_path / "ranges.csv"))
    assert purchases_df.first().signup_time == datetime(2020, 1, 2, 3, 4, 5)
    assert sorted(map(tuple, geolocate_purchases(spark, data_dir).collect())) == [
        (1, "1.0.0.84", 16777300, "First"),
        (2, "1.0.1.5", 16777477, "Second"),
    ]
    assert tuple(
        import_table(
            spark, data_dir, "card_payments", str(tmp_path / "paid.csv")
        ).first()
    ) == (1, *[1.5] * 30, 1)

    (tmp_path / "broken.csv").write_text(
        (tmp_path / "bought.csv").read_text().replace("39", "old")
    )
    with pytest.raises(Exception, match="age must be int, not old"):
        import_table(
            spark, str(tmp_path / "other"), "purchases", str(tmp_path / "broken.csv")
        )


def test_import_preserves_line_order_across_file_splits(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    for name, line_count in {"a": 300, "b": 900}.items():
        (tmp_path / "exports" / f"{name}.csv").write_text(
            "".join(f"{name},{line_no}\n" for line_no in range(1, line_count + 1))
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines = sorted(
            import_table(
                spark, str(tmp_path), "card_csv_lines", str(tmp_path / "exports")
            ).collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [line.line_id for line in lines] == list(range(1, 1201))
    assert [line.line_no for line in lines] == [*range(1, 301), *range(1, 901)]
    assert all(
        line.line_text == f"{line.file_name[-5]},{line.line_no}" for line in lines
    )

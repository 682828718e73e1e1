"""Test whole-file CSV import with header-based column mapping."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import read_json, read_rows, collect_as_dicts
from txnrisk.plans.importing import RAW_FILE_TABLES, import_csv
from txnrisk.sources.schemas import MEASUREMENTS, PURCHASE_CSV_SCHEMA

# Synthetic files, some intentionally malformed.
PURCHASE_LINE_TEMPLATE = (
    "7,2020-01-02 03:04:05,2020-02-03 04:05:06,34,DEVICE,search,Kestrix,F,{},{},0"
)
FILES = {
    "purchases": {
        10: "\n".join(
            [
                ",".join(PURCHASE_CSV_SCHEMA.names),
                PURCHASE_LINE_TEMPLATE.format(39, "1.2"),
                PURCHASE_LINE_TEMPLATE.format(40, "1.0.0.9"),
            ]
        ),
        9: "\r\n".join(
            [
                "\ufeff" + ",".join(PURCHASE_CSV_SCHEMA.names),
                PURCHASE_LINE_TEMPLATE.format(41, "258.7"),
                "",
                PURCHASE_LINE_TEMPLATE.format("old", "x"),
            ]
        ),
        11: None,
        12: "",
    },
    "ip_ranges": {
        -3: '\nCountry,note,"Upper_Bound_IP_Address",lower_bound_ip_address\n"A, ""B""",x,2.56e2,-1\nshort\nC,,,0\n',
        4: "country,lower_bound_ip_address\nD,1\n",
        5: "country,COUNTRY,lower_bound_ip_address,upper_bound_ip_address\n",
    },
    "card_payments": {
        1: f"Time,{','.join(MEASUREMENTS).upper()},Amount,Class\n"
        + "1.5," * 30
        + '"1"\n'
    },
}


def test_parses_each_file_using_its_own_header(spark, tmp_path):
    for dataset, files in FILES.items():
        columns = {
            "file_id": list(files),
            "file_name": list(map(str, files)),
            "content": list(files.values()),
        }
        pq.write_table(
            pa.table(columns), tmp_path / f"{RAW_FILE_TABLES[dataset]}.parquet"
        )
    output_dir = tmp_path / "out"
    lines = collect_as_dicts(import_csv(spark, tmp_path, output_dir))
    rows = {(row["dataset"], row["file_id"], row["row_no"]): row for row in lines}
    assert {
        key: row["status"] for key, row in rows.items() if row["status"] != "ok"
    } == {
        ("purchases", 9, 2): "bad_value",
        ("ip_ranges", -3, 2): "bad_shape",
        ("ip_ranges", 4, 1): "bad_header",
    }
    assert len(rows) == 9 and all(
        (row["row_id"] is None) == (row["status"] != "ok") for row in rows.values()
    )

    purchases = sorted(
        read_rows(output_dir, "purchases"), key=lambda row: row["txn_id"]
    )
    assert [(row["age"], row["ip_address"]) for row in purchases] == [
        (41, "0.0.1.2"),
        (39, "1.2"),
        (40, "1.0.0.9"),
    ]
    ranges = sorted(read_rows(output_dir, "ip_ranges"), key=lambda row: row["range_id"])
    assert [list(row.values())[1:] for row in ranges] == [
        [None, "0.0.1.0", 'A, "B"'],
        ["0.0.0.0", None, "C"],
    ]
    assert list(read_rows(output_dir, "card_payments")[0].values())[1:] == [
        *[1.5] * 30,
        1,
    ]
    quarantined = {row["line_text"] for row in read_rows(output_dir, "quarantine")}
    assert quarantined == {PURCHASE_LINE_TEMPLATE.format("old", "x"), "short", "D,1"}
    report = read_json(output_dir, "import_report")["ip_ranges"]
    assert (
        report["rows_loaded"],
        [file["file_id"] for file in report["files_with_bad_header"]],
    ) == (2, [4, 5])

    csv_dirs = [str(output_dir / f"{dataset}_files.csv") for dataset in FILES]
    import_csv(spark, "no such folder", output_dir, *csv_dirs)
    assert (
        sorted(read_rows(output_dir, "purchases"), key=lambda row: row["txn_id"])
        == purchases
    )
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        import_csv(
            spark,
            "no such folder",
            output_dir,
            *csv_dirs[:2],
            str(tmp_path / "missing.csv"),
        )

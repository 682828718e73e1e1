"""Import CSV files into a data directory, generating surrogate keys because the files have none.

Keys are assigned by file path, then line order. The order matters: the first matching IP range takes
precedence, and deduplication keeps the first of several identical purchases.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnrisk.functions.addresses import normalize_ip, number_to_ip
from txnrisk.functions.sql import array_of, literal, lookup, named_columns, with_columns
from txnrisk.operators.cleaning import coerce_types
from txnrisk.operators.ordering import OrderedGroups
from txnrisk.operators.profiling import union_all
from txnrisk.operators.skew import MeasuredTable, lookup_join
from txnrisk.session import run_concurrently
from txnrisk.sources.csv_files import read_csv_as_text
from txnrisk.sources.export_lines import (
    BAD_SHAPE,
    NUMBER,
    OK,
    matches,
    parse_lines,
    split_fields,
)
from txnrisk.sources.schemas import (
    TABLE_SCHEMAS,
    WHOLE_FILES_SCHEMA,
    require_columns,
    require_schema,
)
from txnrisk.sources.storage import (
    reserve_output_path,
    write_parquet,
    write_report,
    write_table,
)
from txnrisk.sources.tables import read_with_stored_schema
from txnrisk.sources.workspace import resolve_job_dir, materialize

TYPED_TABLES = ("purchases", "card_payments", "ip_ranges")
LINE_TABLES = ("purchase_csv_lines", "card_csv_lines")
# Maps lowercase header names used by other tools to schema column names.
HEADER_ALIASES = {"time": "time_seconds"}

BAD_HEADER = "bad_header"
# Maps each dataset to its raw file table, which stores one source file per row.
RAW_FILE_TABLES = {
    "purchases": "raw_purchase_files",
    "ip_ranges": "raw_range_files",
    "card_payments": "raw_card_files",
}
MAX_REPORTED_FILES = 1000

# Landing files are partitioned by file ID, offset and zero-padded so that directory names sort in ID order.
_FILE_KEY = f"lpad(string(file_id + {2**63}BD), 20, '0')"
_FILE_ID = f"try_cast(try_cast(regexp_extract(file, 'file_key=([0-9]+)/') AS DECIMAL(20)) - {2**63}BD AS BIGINT)"


def _with_line_positions(scan: DataFrame) -> DataFrame:
    """Add the source path (`_file`) and 1-based row numbers per file (`_line_no`) and across files (`_position`).

    A task assigns consecutive IDs within a file split, so only the per-split row counts need sorting.
    """
    metadata_columns = named_columns(
        _file="_metadata.file_path",
        _split="_metadata.file_block_start",
        _serial="monotonically_increasing_id()",
    )
    rows = materialize(scan.select("*", *metadata_columns), "numbered_rows")
    splits = rows.groupBy("_file", "_split").agg(
        *named_columns(_rows="count(*)", _last_serial="max(_serial)", _all="0")
    )
    file_offsets = OrderedGroups(
        materialize(splits, "splits"), "_file", ["_split"]
    ).with_running(_in_file=("sum", "_rows"))
    global_offsets = OrderedGroups(
        file_offsets, "_all", ["_file", "_split"]
    ).with_running(_overall=("sum", "_rows"))
    return lookup_join(
        rows,
        MeasuredTable.store(global_offsets, "split_ends"),
        ["_file", "_split"],
        ["_serial"],
    ).select(
        *scan.columns,
        "_file",
        *named_columns(
            _line_no="_in_file - (_last_serial - _serial)",
            _position="_overall - (_last_serial - _serial)",
        ),
    )


def _read_typed_csv(spark: SparkSession, csv_path: str, table: str) -> DataFrame:
    key = TABLE_SCHEMAS[table].names[0]
    schema = TABLE_SCHEMAS[table][1:]
    raw_df = _with_line_positions(read_csv_as_text(spark, csv_path))
    raw_df = raw_df.toDF(
        *(HEADER_ALIASES.get(name.lower(), name.lower()) for name in raw_df.columns)
    )
    require_columns(raw_df, schema.names, csv_path)
    ip_exprs = {
        name: normalize_ip(name) for name in schema.names if name.endswith("ip_address")
    }
    return coerce_types(
        with_columns(raw_df, **{key: "_position"}, **ip_exprs), schema
    ).select(key, *schema.names)


def _read_raw_lines(spark: SparkSession, csv_path: str) -> DataFrame:
    lines = _with_line_positions(spark.read.text(csv_path))
    return lines.select(
        *named_columns(
            line_id="_position",
            file_name="_file",
            line_no="int(_line_no)",
            line_text="value",
        )
    )


def import_table(
    spark: SparkSession, data_dir: str, table: str, csv_path: str
) -> DataFrame:
    """Import a CSV file, directory or glob as a new input table in `data_dir` and return the table.

    For `purchases`, `card_payments` and `ip_ranges`, columns are matched by header name, ignoring case and order.
    IP addresses may be dotted or numeric, and a value that cannot be cast fails the import. For exports that may
    contain malformed lines, use `import_csv`, or import `purchase_csv_lines` or `card_csv_lines` for ingestion.
    """
    if table not in TYPED_TABLES + LINE_TABLES:
        raise ValueError(
            f"Cannot import {table!r}; choose one of {', '.join(TYPED_TABLES + LINE_TABLES)}"
        )
    df = (
        _read_typed_csv(spark, csv_path, table)
        if table in TYPED_TABLES
        else _read_raw_lines(spark, csv_path)
    )
    return write_parquet(df, f"{data_dir}/{table}.parquet")


def _write_landing_files(
    spark: SparkSession, data_dir: str, dataset: str, folder: str
) -> str:
    """Write each non-null `content` value to its own file from the executors and return the landing directory."""
    raw_files = read_with_stored_schema(spark, data_dir, RAW_FILE_TABLES[dataset])
    require_schema(raw_files, WHOLE_FILES_SCHEMA, RAW_FILE_TABLES[dataset])
    path = reserve_output_path(spark, folder, f"{dataset}_files.csv")
    keyed_files = raw_files.filter("content IS NOT NULL").select(
        *named_columns(file_key=_FILE_KEY), "content"
    )
    keyed_files.write.mode("overwrite").partitionBy("file_key").text(
        path, lineSep="\r\n"
    )
    return path


def _align_rows_to_schema(scan: DataFrame, schema: StructType) -> DataFrame:
    """Reorder the fields of each non-empty line to match `schema`, using its file's header.

    Returns `file`, `row_no`, `position`, `written` (raw text), `line_text` (reordered) and `fault` (alignment error).
    """
    raw_lines = scan.select(
        *named_columns(written=r"regexp_replace(value, r'\r\z', '')")
    ).filter("written != ''")
    lines = _with_line_positions(raw_lines).selectExpr(
        "_file AS file", "_line_no - 1 AS row_no", "_position AS position", "written"
    )
    normalized_name = "lower(IF(startswith(name, chr(34)), substring(name, 2, length(name) - 2), name))"
    header_names = f"transform(cells, name -> coalesce({lookup(normalized_name, HEADER_ALIASES, 'STRING')}, {normalized_name}))"
    expected_names = array_of(map(literal, schema.names))
    split_lines = with_columns(lines, cells=split_fields("written"))
    headers = with_columns(
        split_lines.filter("row_no = 0"), titles=header_names
    ).select(
        "file",
        *named_columns(
            width="size(cells)",
            places=f"transform({expected_names}, name -> int(array_position(titles, name)) - 1)",
            is_sound=f"array_join(cells, ',') = written AND forall({expected_names}, name -> "
            "size(array_remove(titles, name)) = size(titles) - 1)",
        ),
    )
    rows = lookup_join(
        split_lines, MeasuredTable.store(headers, "headers"), ["file"], ["position"]
    )
    is_malformed = "size(cells) != width OR array_join(cells, ',') != written"
    return rows.select(
        *lines.columns,
        *named_columns(
            fault=f"CASE WHEN NOT is_sound THEN '{BAD_HEADER}' WHEN {is_malformed} THEN '{BAD_SHAPE}' END",
            line_text="array_join(transform(places, place -> get(cells, place)), ',', '')",
        ),
    )


def _import_dataset(
    scan: DataFrame, dataset: str, folder: str
) -> tuple[DataFrame, dict]:
    """Write a dataset's valid rows to its table and return all its data lines and its import report entry."""
    key = TABLE_SCHEMAS[dataset].names[0]
    schema = TABLE_SCHEMAS[dataset][1:]
    parsed = parse_lines(
        with_columns(_align_rows_to_schema(scan, schema), line_no="0"), schema
    )
    validated = with_columns(parsed, status="coalesce(fault, status)").drop(
        "fault", "line_text", "line_no"
    )
    lines = materialize(
        with_columns(validated, written=f"IF(status = '{OK}', NULL, written)"),
        "imported_lines",
    )

    ip_columns = [name for name in schema.names if name.endswith("ip_address")]
    is_header_or_invalid = f"row_no = 0 OR status != '{OK}'"
    numeric_flags = {
        f"numeric_{name}": f"bool_and({is_header_or_invalid} OR {matches(name, NUMBER)})"
        for name in ip_columns
    }
    file_aggs = named_columns(
        file_id=f"coalesce({_FILE_ID}, min(position))",
        bad_header=f"bool_or(status = '{BAD_HEADER}')",
    )
    files = MeasuredTable.store(
        lines.groupBy("file").agg(*file_aggs, *named_columns(**numeric_flags)),
        "imported_files",
    )
    column_exprs = {"row_id": "position"} | {name: name for name in schema.names}
    for name in ip_columns:
        column_exprs[name] = (
            f"IF(numeric_{name}, {number_to_ip(f'try_cast({name} AS DOUBLE)')}, {name})"
        )
    rows = lookup_join(
        lines.filter("row_no > 0"), files, ["file"], ["position"]
    ).select(
        *named_columns(dataset=literal(dataset)),
        *("file_id", "file", "row_no", "status", "written"),
        *named_columns(
            **{
                name: f"IF(status = '{OK}', {expr}, NULL)"
                for name, expr in column_exprs.items()
            }
        ),
    )
    table = write_table(
        rows.filter(f"status = '{OK}'").selectExpr(f"row_id AS {key}", *schema.names),
        folder,
        dataset,
    )
    bad_header_files = files.rows.filter("bad_header").select("file_id", "file")
    reported_files = [
        row.asDict()
        for row in bad_header_files.orderBy("file_id")
        .limit(MAX_REPORTED_FILES)
        .collect()
    ]
    return rows, {
        "rows_loaded": table.count(),
        "bad_headers": bad_header_files.count(),
        "files_with_bad_header": reported_files,
    }


def import_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    purchases_csv: str | None = None,
    ranges_csv: str | None = None,
    cards_csv: str | None = None,
) -> DataFrame:
    """Load CSV files with headers into `purchases`, `ip_ranges` and `card_payments` and return every data line.

    Each dataset is read from the given file or directory, falling back to its raw file table in `data_dir`,
    which is first written out as landing files. A missing source fails the job before any table is written.
    Columns are matched by each file's header, ignoring case and order. An IP column that is entirely numeric
    within a file is converted to dotted notation. Keys follow file and line order, so they are stable across reruns.
    Malformed lines, lines with invalid values and lines from files with a bad header go to `quarantine`. The
    import report records the number of rows loaded and lists the first files with a bad header.
    """
    folder = resolve_job_dir(spark, output_dir, "import_csv")

    def read_dataset(dataset: str, path: str | None) -> DataFrame:
        source_path = path or _write_landing_files(spark, data_dir, dataset, folder)
        return spark.read.text(source_path, lineSep="\n", recursiveFileLookup=True)

    dataset_paths = zip(RAW_FILE_TABLES, (purchases_csv, ranges_csv, cards_csv))
    scans = run_concurrently(
        spark,
        *(partial(read_dataset, dataset, path) for dataset, path in dataset_paths),
    )
    import_tasks = (
        partial(_import_dataset, lines, dataset, folder)
        for lines, dataset in zip(scans, RAW_FILE_TABLES)
    )
    tables, reports = zip(*run_concurrently(spark, *import_tasks))
    rows = union_all(tables)
    bad_lines = rows.filter(f"status != '{OK}'").withColumnRenamed(
        "written", "line_text"
    )
    write_table(
        bad_lines.select("dataset", "file_id", "file", "row_no", "line_text", "status"),
        folder,
        "quarantine",
    )
    write_report(spark, dict(zip(RAW_FILE_TABLES, reports)), folder, "import_report")
    return rows.select(
        *(name for name in rows.columns if name not in ("file", "written", "class")),
        "class",
    )

import csv
import itertools
import sys
import zipfile
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from holdfast import schema
from holdfast.plans import (
    datasets,
    datasets_sql,
    deliveries,
    deliveries_sql,
    totals,
    totals_sql,
)
from holdfast.shipping import ship_package
from holdfast.sources import csv_files, files
from holdfast.sources.csv_files import read_csv_inferred, read_csv_text, write_csv
from holdfast.sources.exports import (
    InputError,
    read_export,
    read_raw,
    filter_and_cast_logs,
)
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.run_log import Run, RunLog
from holdfast.sources.scratch import materialize, get_checkpoint_dir
from holdfast.sources.workspace import Workspace
from tests.support import assert_matches_sql, assert_rows, session_settings


@pytest.fixture(params=["small files", "large files"])
def any_file_size(request, spark, monkeypatch):
    """Run a test with default settings, then with every file over the per-task size limit."""
    settings = {}
    if request.param == "large files":
        monkeypatch.setattr(csv_files, "MOST_BYTES_PER_TASK", 1)
        settings["spark.sql.files.maxPartitionBytes"] = "2k"
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize("line_break", ["\n", ";"])
def test_csv_round_trip_preserves_arbitrary_text(
    spark, work_dir, any_file_size, line_break
):
    chars = ['"', ",", "\\", line_break, "\r", " ", "\t", "#", "\0", "\ufeff", "é", "a"]
    texts = [
        "".join(combo)
        for size in (1, 2, 3)
        for combo in itertools.product(chars, repeat=size)
    ]
    rows = [(text, text) for text in [*texts, "NA", "null", "007", "x" * 100_000, None]]
    rows.append(("first", "last"))
    df = spark.createDataFrame(rows, "first string, last string")
    write_csv(df, work_dir)
    write_csv(df, work_dir)
    assert_rows(read_csv_text(spark, work_dir), rows)


@pytest.mark.parametrize("name", ["ann", "a\r\nn"])
def test_csv_supports_crlf_line_endings(spark, tmp_path, any_file_size, name):
    (tmp_path / "rows.csv").write_bytes(
        f'"msno","n"\r\n"{name}",1\r\nbob,\r\n'.encode()
    )
    df = read_csv_text(spark, str(tmp_path / "rows.csv"))
    assert_rows(df.select("msno", "n"), [(name, "1"), ("bob", None)])


@pytest.mark.parametrize("file", ["payments.csv", "payments.csv/part-0.csv"])
def test_file_and_directory_ingest_identically(
    spark, tmp_path, work_dir, any_file_size, file
):
    # The malformed records are synthetic.
    suffix = "149,149,1,20170201,20170301,0"
    records = [
        f"ann,1,30,{suffix}",
        f'bob,1,"3\n0",{suffix}',
        f"cy,1,30,{suffix},surplus",
        "di,1",
    ]
    (tmp_path / file).parent.mkdir(exist_ok=True)
    (tmp_path / file).write_text(
        "\n".join([",".join(schema.PAYMENTS.columns), *records])
    )
    ingested_df = deliveries.payments_typed_ingest(spark, str(tmp_path), work_dir)
    assert_rows(
        ingested_df.select("msno", "bad_columns", "status"),
        [
            ("ann", "", "loaded"),
            ("bob", "payment_plan_days", "quarantined"),
            ("cy", "misshapen_record", "quarantined"),
            ("di", "misshapen_record", "quarantined"),
        ],
    )
    malformed_df = (
        Workspace(spark, work_dir)
        .read("typed_payments")
        .select("text.misshapen_record")
    )
    assert_rows(malformed_df.dropna(), [(record,) for record in records[2:]])


@pytest.mark.parametrize("city", ['a, "b"', '\n"a"\n\nk1,2,3,4,5,6\n'])
def test_large_csv_is_split_across_partitions(spark, tmp_path, monkeypatch, city):
    monkeypatch.setattr(csv_files, "MOST_BYTES_PER_TASK", 16_000)
    rows = [(f"k{i}", city, "30", None, "7", "20160101") for i in range(2_000)]
    with open(tmp_path / "members.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [list(schema.MEMBERS.columns), *rows]
        )
    small_partition_settings = {
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_partition_settings):
        members_df = read_raw(spark, str(tmp_path), schema.MEMBERS)
        assert max(members_df.rdd.glom().map(len).collect()) < 1_500
        assert_rows(members_df, rows)


def test_unescaped_quotes_do_not_merge_records(spark, tmp_path, any_file_size):
    (tmp_path / "rows.csv").write_text('msno,note\nann,7" single\nbob,12" album\n')
    df = read_csv_text(spark, str(tmp_path / "rows.csv"))
    assert_rows(df, [("ann", '7" single'), ("bob", '12" album')])


def test_window_filter_keeps_only_valid_dates_for_string_and_date_columns(spark):
    table = schema.Table("log", {"date": "date"})
    window = date(2017, 1, 30), date(2017, 2, 2)
    # These synthetic invalid dates all fall inside the window when compared as strings.
    invalid_dates = ["20170132", "20170200", "2017020", "20170201 ", "201702011"]
    date_strings = [
        "20170129",
        "20170130",
        "20170202",
        "20170203",
        None,
        *invalid_dates,
    ]
    string_df = spark.createDataFrame(
        [(value,) for value in date_strings], "date string"
    )
    typed_df = filter_and_cast_logs(
        string_df, table, date(2017, 1, 1), date(2017, 12, 31)
    )
    for df in (string_df, typed_df):
        assert_rows(
            filter_and_cast_logs(df, table, *window), [(day,) for day in window]
        )


def test_csv_schema_inference_uses_all_values(spark, tmp_path):
    (tmp_path / "rows.csv").write_text(
        "msno,n,price,huge,stray,empty,day\n"
        "ann, +9000000000,9.5,9223372036854775808,1,,2017-02-28\n"
        "NA,null,3,1,1d,NaN,2017-02-30\n"
    )
    df = read_csv_inferred(spark, str(tmp_path / "rows.csv"), {"day": "yyyy-MM-dd"})
    expected_dtypes = [
        "string",
        "bigint",
        "double",
        "double",
        "string",
        "double",
        "date",
    ]
    assert [dtype for _, dtype in df.dtypes] == expected_dtypes
    first_row = ("ann", 9_000_000_000, 9.5, 2.0**63, "1", None, date(2017, 2, 28))
    assert_rows(df, [first_row, (None, None, 3.0, 1.0, "1d", None, None)])


def test_single_csv_files_with_export_names_match_parquet_results(
    spark, tiny_dir, tmp_path
):
    base_tables = (schema.LABELS, schema.MEMBERS, schema.PAYMENTS, schema.USER_LOGS)
    for table in (
        *base_tables,
        schema.NEXT_LABELS,
        schema.NEXT_PAYMENTS,
        schema.NEXT_USER_LOGS,
    ):
        with open(
            tmp_path / f"{table.alias or table.name}.csv", "w", newline=""
        ) as file:
            writer = csv.DictWriter(file, sorted(table.columns), lineterminator="\n")
            writer.writeheader()
            writer.writerows(
                pq.read_table(f"{tiny_dir}/{table.name}.parquet").to_pylist()
            )
    modelling_df = datasets.model_dataset(spark, str(tmp_path))
    assert_matches_sql(modelling_df, tiny_dir, datasets_sql.MODELLING_TABLE)
    totals_df = totals.model_dataset_totals(spark, str(tmp_path))
    assert_matches_sql(totals_df, tiny_dir, totals_sql.TOTALS_TABLE)


def test_csv_directory_supports_multiline_records(spark, awkward_dir, tmp_path):
    write_csv(
        read_raw(spark, awkward_dir, schema.PAYMENTS), str(tmp_path / "payments.csv")
    )
    ingested_df = deliveries.payments_typed_ingest(spark, str(tmp_path))
    assert_matches_sql(ingested_df, awkward_dir, deliveries_sql.INGESTED_PAYMENTS)


def test_read_export_accepts_already_typed_columns(spark, tmp_path):
    ddl = "msno string, city bigint, bd int, gender string, registered_via int, day int"
    members_df = spark.createDataFrame([("ann", 4, 30, "", None, 20170228)], ddl)
    members_df = members_df.withColumnRenamed("day", "registration_init_time")
    members_df.write.parquet(str(tmp_path / "members.parquet"))
    typed_df = read_export(spark, str(tmp_path), schema.MEMBERS)
    assert dict(typed_df.dtypes) == schema.MEMBERS.columns
    assert_rows(typed_df, [("ann", 4, 30, None, None, date(2017, 2, 28))])


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "churn_labels.csv").write_text("msno,outcome\nann,1\n")
    with pytest.raises(
        InputError, match="churn_labels.csv lacks the column.* is_churn"
    ):
        read_export(spark, str(tmp_path), schema.LABELS)


def test_missing_table_error_lists_expected_files(spark, tmp_path):
    with pytest.raises(InputError, match="user_logs.parquet, user_logs.csv"):
        read_export(spark, str(tmp_path), schema.USER_LOGS)


def test_package_is_shipped_to_executors(spark):
    def is_module_in_archive(_):
        archive = next(path for path in sys.path if path.endswith("holdfast.zip"))
        return "holdfast/learning/trees.py" in zipfile.ZipFile(archive).namelist()

    for _ in range(2):
        ship_package()
    assert spark.sparkContext.parallelize([0], 1).map(
        is_module_in_archive
    ).collect() == [True]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("name", ["", "..", "models/../..", "/tmp"])
def test_workspace_rejects_paths_outside_work_dir(spark, work_dir, name):
    with pytest.raises(ValueError, match="inside the work folder"):
        Workspace(spark, work_dir).path(name)


def test_truncated_json_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "note.json").write_text('{"staged": "/sha')
    assert files.read_json(spark, str(tmp_path / "note.json")) is None
    assert files.read_json(spark, str(tmp_path / "other.json")) is None


def test_keyed_table_keeps_latest_row_across_snapshots(spark, work_dir):
    table = KeyedTable(spark, work_dir, ["key"], versions_per_snapshot=3)
    expected = {}
    for changes in [{1: 10, 2: 20}, {2: None, 3: 30}, {}, {1: 11}, {4: 40, 1: 12}]:
        table.upsert(spark.createDataFrame(list(changes.items()), "key int, value int"))
        expected |= changes
        assert_rows(table.read(), expected.items())
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "version=3",
        "version=4",
    }


def test_keyed_table_ignores_uncommitted_upsert(spark, work_dir):
    table = KeyedTable(spark, work_dir, ["key"])
    assert not table.exists()
    for value in (10, 11):
        table.upsert(spark.createDataFrame([(1, value)], "key int, value int"))
    Path(work_dir, "version=1", "_SUCCESS").unlink()
    assert_rows(table.read(), [(1, 10)])
    table.upsert(spark.createDataFrame([(2, 20)], "key int, value int"))
    assert_rows(table.read(), [(1, 10), (2, 20)])


def test_run_log_keeps_earlier_runs_without_duplicates(spark, work_dir):
    log = RunLog(Workspace(spark, work_dir))
    first = Run("first", {"c": 1}, {"f1": 0.5, "auc": None})
    second = Run("second", {}, {"f1": 0.6})
    for run in (first, second, first):
        log.record(run)
    expected = [
        (first.run_id, "f1", "first", '{"c": 1}', 0.5),
        (second.run_id, "f1", "second", "{}", 0.6),
    ]
    assert_rows(log.read(), expected)

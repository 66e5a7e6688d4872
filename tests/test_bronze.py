"""Tests for bronze ingestion: source formats, lineage columns and handling of unreadable sources."""

import functools
import hashlib
import itertools
import json
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from shelfmark.bronze import json_tables
from shelfmark.bronze.folders import ingest_folders
from shelfmark.bronze.lineage import LINEAGE_COLUMNS
from shelfmark.bronze.loader import (
    CSV_DIALECT,
    SourceConfig,
    load_manifest,
    load_source,
    read_manifest,
)
from shelfmark.bronze.queries import (
    EXTRACT_FIELDS,
    bronze_field_catalog,
    load_extract_csv,
)
from shelfmark.ingest.records import detect_layout, split_records
from shelfmark.sources import files, small_files
from tests.event_log import measured
from tests.support import (
    collect_column,
    get_expected_rows,
    make_df,
    collect_by_key,
    records,
    session_settings,
)


def load_and_read_source(spark, tmp_path, source_format, file_contents, **options):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    for name, text in file_contents.items():
        (landing_dir / name).write_text(text, newline="")
    return load_source(
        spark,
        SourceConfig("table", source_format, str(landing_dir), **options),
        str(tmp_path / "bronze"),
    ).read()


def test_folder_load_unions_files_and_adds_lineage_columns(spark, tmp_path):
    df = load_and_read_source(
        spark,
        tmp_path,
        "ndjson",
        {"a b+c.json": '{"x": 1}\n{"x": 1}', "d.json": '{"y.z": "é"}'},
    )
    rows = records(df.orderBy("_source_file"))
    assert df.columns == ["x", "y.z", *LINEAGE_COLUMNS]
    assert [row["_source_file"] for row in rows] == [
        "a b+c.json",
        "a b+c.json",
        "d.json",
    ]
    hash_inputs = ("1|None", "1|None", "None|é")
    assert [row["_row_hash"] for row in rows] == [
        hashlib.md5(text.encode()).hexdigest() for text in hash_inputs
    ]
    assert {row["_source_system"] for row in rows} == {"table"}


def test_csv_distinguishes_null_from_empty_string_and_accepts_reader_options(
    spark, tmp_path
):
    text = 'id;text\n1;\n2;""\n3; a \n4;"say ""hi"";\nbye"\n'
    df = load_and_read_source(
        spark,
        tmp_path,
        "csv",
        {"a.csv": text},
        schema="id int, text string",
        options={"sep": ";"},
    )
    assert collect_column(df, "text", "id") == [None, "", " a ", 'say "hi";\nbye']


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic data: every string of up to three characters that need special handling in CSV.
    texts = [
        None,
        *[
            "".join(chars)
            for length in range(4)
            for chars in itertools.product('",\n\r\t \\#\0é', repeat=length)
        ],
    ]
    df = make_df(spark, "id int, text string", enumerate(texts))
    df.write.options(**CSV_DIALECT).csv(str(tmp_path / "csv"), lineSep="\n")
    source = SourceConfig(
        "texts",
        "csv",
        str(tmp_path / "csv"),
        schema="id int, text string",
        options={"lineSep": "\n"},
    )
    assert (
        collect_column(load_source(spark, source, str(tmp_path)).read(), "text", "id")
        == texts
    )


def test_duplicate_lines_have_same_hash_regardless_of_row_id(spark, tmp_path):
    line = "9,A,Soap,2,2024-01-01,1.5,,France,0.25"
    (tmp_path / "export.csv").write_text(
        f"row_id,{','.join(EXTRACT_FIELDS)}\n1,{line}\n2,{line}\n"
    )
    hashes = collect_column(
        load_extract_csv(spark, str(tmp_path / "export.csv"), str(tmp_path)),
        "_row_hash",
    )
    assert (
        hashes
        == [hashlib.md5(b"9|A|Soap|2|2024-01-01|1.500|None|France|0.2500").hexdigest()]
        * 2
    )


def test_json_with_unknown_layout_is_flattened_to_columns_named_by_path(
    spark, tmp_path
):
    documents = {
        "wrapped.json": {"data": [{"port": {"code": "x", "quay": {"no": 1}}}]},
        "keyed.json": {"n": [{"v": [1]}], "k": 2},
    }
    df = load_and_read_source(
        spark,
        tmp_path,
        "json",
        {name: json.dumps(body, indent=1) for name, body in documents.items()},
    )
    actual_df = df.orderBy("layout", "record_no").select(
        "region", "v", "_key", "_value", "port_code", "port_quay_no"
    )
    assert [tuple(row) for row in actual_df.collect()] == [
        ("n", "[1]", None, None, None, None),
        (None, None, "k", "2", None, None),
        (None, None, None, None, "x", "1"),
    ]


def make_market_feeds(spark, *feeds):
    rows = [
        (file_id, source, f"{file_id}.json", body, "2024-01-01")
        for file_id, (source, body) in enumerate(feeds)
    ]
    return make_df(spark, "market_feeds", rows)


def reference_flatten(value, path=""):
    if not isinstance(value, dict):
        return {} if value is None else {path: value}
    escaped = {
        name.replace("~", "~0").replace("/", "~1"): child
        for name, child in value.items()
    }
    return {
        key: leaf
        for name, child in escaped.items()
        for key, leaf in reference_flatten(child, f"{path}/{name}").items()
    }


@pytest.mark.parametrize("map_sources", [(), ("a/b",)])
def test_stores_all_leaf_fields_of_wide_nested_record_with_name_collisions(
    spark, tmp_path, map_sources
):
    nested = functools.reduce(
        lambda acc, level: {f"level{level}": acc}, range(40), "bottom"
    )
    colliding_fields = {
        "region": "north",
        "source": "pos",
        "Qty": 1,
        "qty": 2,
        "a": {"b": 3},
        "a_b": 4,
        "a/b": 5,
        "a~1b": 6,
    }
    record = (
        {f"keyword {i}": i for i in range(500)}
        | colliding_fields
        | {"fields": 7, "": 8, "x.`y`": 9, "deep": nested}
    )
    load_result = json_tables.load_json_feeds(
        make_market_feeds(spark, ("a/b", json.dumps(record))),
        str(tmp_path),
        map_sources,
    )
    df = spark.read.parquet(str(tmp_path / "a%2Fb_records")).drop("record")
    values_by_path = {
        row["field_path"]: row["value"]
        for row in records(json_tables.unpivot_field_values(df))
    }
    assert values_by_path == {
        path: str(value) for path, value in reference_flatten(record).items()
    }
    assert collect_column(load_result.catalog(), "field_path") == sorted(values_by_path)
    if not map_sources:
        assert tuple(df.select("qty", "a_b", "keyword 499").first()) == (
            "2",
            "4",
            "499",
        )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_catalog_lists_leaf_fields_of_all_records(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    occurrences_by_field = defaultdict(list)
    landed_at_by_file = {
        row["file_id"]: row["landed_at"]
        for row in pq.read_table(f"{data_dir}/market_feeds.parquet").to_pylist()
    }
    json_types = {
        list: "array",
        bool: "boolean",
        int: "number",
        float: "number",
        str: "string",
    }
    for row in get_expected_rows("json_records", data_dir):
        for path, value in reference_flatten(json.loads(row["record"])).items():
            occurrences_by_field[row["source"], path].append(
                (
                    row["file_id"],
                    json_types[type(value)],
                    landed_at_by_file[row["file_id"]],
                )
            )

    def summarize_field(file_ids, types, timestamps):
        return (
            len(file_ids),
            len(set(file_ids)),
            sorted(set(types)),
            min(timestamps),
            max(timestamps),
        )

    expected = [
        (*key, *summarize_field(*zip(*occurrences, strict=True)))
        for key, occurrences in occurrences_by_field.items()
    ]
    assert sorted(
        map(tuple, bronze_field_catalog(spark, data_dir).collect())
    ) == sorted(expected)


def test_catalog_raises_when_table_is_missing_a_parsed_value(spark, tmp_path):
    complete_load = json_tables.load_json_feeds(
        make_market_feeds(spark, ("s", '{"x": 1, "y": 2}')), str(tmp_path / "whole")
    )
    lossy_load = json_tables.load_json_feeds(
        make_market_feeds(spark, ("s", '{"x": 1, "y": null}')), str(tmp_path / "lossy")
    )
    with pytest.raises(ValueError, match="/y"):
        json_tables.JsonLoadResult(complete_load.parsed, lossy_load.tables).catalog()


@pytest.mark.parametrize(
    ("layout", "opening", "closing"),
    [("array", "[", "]"), ("wrapped", '{"data":\\n[', "]}")],
)
def test_file_exceeding_variant_size_limit_yields_all_records(
    spark, layout, opening, closing
):
    record_expr = """concat('{"text": "', repeat('x', 1000000 + int(id)), '"},')"""
    body_expr = (
        f"concat('{opening}', repeat({record_expr}, 140), '{{}}{closing}') AS body"
    )
    records_df = split_records(
        detect_layout(spark.range(1).selectExpr("id AS file_id", body_expr))
    )
    assert records_df.groupBy("layout").count().collect() == [(layout, 141)]


@pytest.mark.parametrize(
    ("opening", "closing"),
    [("", ""), ("[{},", "]"), ('{"data":\\n[{},', "]}"), ('{"a": 1,\\n"b":', "}")],
)
def test_record_exceeding_variant_size_limit_raises_instead_of_being_skipped(
    spark, opening, closing
):
    body_expr = f"""concat('{opening}{{"text": "', repeat('x', 135000000 + int(id)), '"}}{closing}') AS body"""
    with pytest.raises(SparkRuntimeException, match="too large to hold"):
        split_records(detect_layout(spark.range(1).selectExpr(body_expr))).groupBy(
            "layout"
        ).count().collect()


def test_folder_load_skips_only_bad_files_and_preserves_table_on_bad_batch(
    spark, tmp_path, caplog
):
    def ingest_batch(batch_name, file_contents):
        (tmp_path / batch_name).mkdir()
        for file_name, text in file_contents.items():
            (tmp_path / batch_name / file_name).write_text(text)
        report_df = ingest_folders(
            spark,
            {"s": str(tmp_path / batch_name), "gone": str(tmp_path / "gone")},
            str(tmp_path),
        )
        return (
            report_df.orderBy("size_bytes")
            .select("status", "record_count", "folder_rows")
            .collect()
        )

    # The truncated file is synthetic test data.
    first_report = ingest_batch(
        "first",
        {"1": "", "a b+c.json": "[]", "cut.json": '[{"x', "4": '{"x": 1}\n{"y": 2}'},
    )
    assert first_report == [
        ("empty", 0, 2),
        ("empty", 0, 2),
        ("unreadable", 0, 2),
        ("loaded", 2, 2),
    ]
    assert "cut.json" in caplog.text
    assert ingest_batch("second", {"a b": "", "5": "<html>"}) == [
        ("empty", 0, 2),
        ("unreadable", 0, 2),
    ]
    assert pq.read_table(tmp_path / "bronze" / "s_records")[
        "_source_file"
    ].to_pylist() == ["4", "4"]


def test_loading_many_small_files_uses_fewer_tasks_than_files(spark, tmp_path):
    (tmp_path / "landed").mkdir()
    # The truncated file is synthetic test data.
    for i, text in enumerate(["", '[{"x', *['{"x": 1}'] * 398]):
        (tmp_path / "landed" / str(i)).write_text(text)
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "16m"}
    ), measured(spark, tmp_path) as metrics:
        report_df = ingest_folders(
            spark, {"s": str(tmp_path / "landed")}, str(tmp_path)
        )
    assert metrics.tasks < 400
    assert collect_column(report_df, "status", "file_id") == [
        "empty",
        "unreadable",
        *["loaded"] * 398,
    ]
    source_files = pq.read_table(tmp_path / "bronze" / "s_records")[
        "_source_file"
    ].to_pylist()
    assert sorted(map(int, source_files)) == list(range(2, 400))


def test_file_listing_is_consistent_below_and_above_small_file_threshold(
    spark, tmp_path
):
    hidden_files = ["_SUCCESS", ".draft", "_log/a", "b._COPYING_"]
    for name in [
        "a b+c%20#?.json",
        "é\u00a0[1]{2}^|'\"&;=@~",
        "_k=v/a",
        "deep/er/and/deeper/a",
        *hidden_files,
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"\xff" + name.encode())
    (tmp_path / "no bytes").touch()
    small_listing = files.list_files(spark, str(tmp_path)).collect()
    for i in range(small_files.SMALL_FILE_COUNT_THRESHOLD):
        (tmp_path / f"{i}.more").write_text("{}")
    large_listing = files.list_files(spark, str(tmp_path)).collect()
    assert (len(small_listing), len(large_listing)) == (
        5,
        5 + small_files.SMALL_FILE_COUNT_THRESHOLD,
    )
    assert sorted(
        row for row in large_listing if not row.path.endswith(".more")
    ) == sorted(small_listing)


def test_manifest_load_skips_bad_sources_and_is_idempotent(spark, tmp_path):
    pq.write_table(pa.table({"x": [1, 1]}), tmp_path / "good.parquet")
    # Synthetic, deliberately corrupted files.
    file_contents = {
        "corrupt.parquet": "text",
        "cut.ndjson": '{"x": 1}\n{"x',
        "blank.ndjson": "",
        "junk.json": "<html>",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    entries = [
        dict(zip(("table_name", "source_format"), name.split("."), strict=True))
        | {"path": str(tmp_path / name)}
        for name in ["good.parquet", "missing.csv", *file_contents]
    ]
    (tmp_path / "manifest").write_text(json.dumps(entries))
    for _ in range(2):
        manifest = read_manifest(spark, tmp_path / "manifest")
        report = collect_by_key(
            load_manifest(spark, manifest, str(tmp_path / "bronze")), "table_name"
        )
        outcomes = {
            name: (row["status"], row["row_count"]) for name, row in report.items()
        }
        assert outcomes == dict.fromkeys(report, ("skipped", 0)) | {
            "good": ("loaded", 2)
        }
    assert pq.read_table(tmp_path / "bronze" / "good").num_rows == 2


@pytest.mark.parametrize("schema", [None, "a string, b string, c string"])
def test_csv_files_are_unioned_by_column_name(spark, tmp_path, schema):
    file_contents = {
        "first.csv": "a,b\n1,x\n",
        "second one.csv": "b,a\ny,2\n",
        "third.csv": "c,a\nz,3\n",
    }
    df = load_and_read_source(spark, tmp_path, "csv", file_contents, schema=schema)
    assert df.orderBy("a").select("a", "b", "c").collect() == [
        ("1", "x", None),
        ("2", "y", None),
        ("3", None, "z"),
    ]


# Synthetic, deliberately corrupted files.
@pytest.mark.parametrize(
    ("source_format", "good", "bad"),
    [
        ("ndjson", '{"x": "1"}', '{"x": "2", "y": 3}\n{"x'),
        ("csv", "x\n1\n", "x\n2\n3,4\n"),
        ("json", '[{"x": "1"}]', '[{"x": "2"}, {'),
        ("parquet", None, "not Parquet"),
    ],
)
def test_skips_only_corrupt_file_and_preserves_existing_table(
    spark, tmp_path, caplog, source_format, good, bad
):
    landing_dir = tmp_path / "landed"
    (landing_dir / "later").mkdir(parents=True)
    (landing_dir / "later" / "bad file").write_text(bad)
    for name in ("a", "b"):
        if good is None:
            pq.write_table(pa.table({"x": ["1"]}), landing_dir / name)
        else:
            (landing_dir / name).write_text(good)
    for folder, expected_outcome in (
        (landing_dir, ("loaded", 2)),
        (landing_dir / "later", ("skipped", 0)),
    ):
        report_df = load_manifest(
            spark,
            [SourceConfig("table", source_format, str(folder))],
            str(tmp_path / "bronze"),
        )
        assert report_df.select("status", "row_count").collect() == [expected_outcome]
        stored_columns = pq.read_table(tmp_path / "bronze" / "table").to_pydict()
        assert stored_columns["x"] == ["1", "1"] and "y" not in stored_columns
    assert "bad file" in caplog.text


def test_rejects_unknown_source_format():
    with pytest.raises(ValueError, match="xlsx"):
        SourceConfig("table", "xlsx", "anywhere")

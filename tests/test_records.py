import datetime as dt
import glob
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from linesmith.plans import records

SCHEMA = ("record_id bigint, field1 string, field2 int, payload string, tags array<string>, "
          "pos struct<x:double,y:double>, amount decimal(12,2), created_at timestamp")
# Made-up records for the test, with the awkward values the exports must keep.
ROWS = [
    (1, None, 2, 'say "hi", then go', ["a", ""], (1.0, None), Decimal("12.30"), dt.datetime(2020, 1, 1)),
    (2, "null", 10, "line one\nline two", [], (float("nan"), 2.0), Decimal("-0.50"), None),
    (3, "", None, "", None, None, None, dt.datetime(2021, 5, 6, 7, 8, 9)),
    (4, "  padded  ", 2, "k: v, it's", ["x", "x"], (3.0, 4.0), Decimal("1.00"), dt.datetime(2020, 1, 1)),
    (5, "K", 2, None, ["é"], (5.0, 6.0), Decimal("0.00"), dt.datetime(2020, 1, 1)),
    (5, "K", 2, None, ["é"], (5.0, 6.0), Decimal("0.00"), dt.datetime(2020, 1, 1)),
    (6, "K", 10, "crlf\r\nend", ["b"], (7.0, 8.0), Decimal("3.10"), dt.datetime(2020, 1, 1)),
    (7, "K", 2, " trailing ", ["c"], (9.0, 1.0), Decimal("2.00"), dt.datetime(2020, 1, 1)),
]


@pytest.fixture()
def base(spark, out_dir):
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.parquet(f"{out_dir}/keyed_records.parquet")
    return out_dir


def test_csv_keeps_values_positions_and_null_vs_empty(spark, base):
    back = records.parquet_to_csv(spark, base)
    assert back.columns == ["record_id", "field1", "field2", "payload", "tags", "pos", "amount", "created_at"]
    rows = sorted(back.collect(), key=lambda r: (int(r.record_id), str(r.field1)))
    assert len(rows) == len(ROWS)
    assert rows[0].field1 is None and rows[0].payload == 'say "hi", then go' and rows[0].amount == "12.30"
    assert rows[1].field1 == "null" and rows[1].payload == "line one\nline two"
    assert rows[2].field1 == "" and rows[2].payload == "" and rows[2].field2 is None and rows[2].tags is None
    assert rows[3].field1 == "  padded  " and rows[3].payload == "k: v, it's"
    assert rows[6].payload == "crlf\r\nend" and rows[7].payload == " trailing "
    assert rows[0].tags == '["a",""]'


@pytest.mark.parametrize("codec,footer", [("none", "UNCOMPRESSED"), ("SNAPPY", "SNAPPY"), ("gzip", "GZIP")])
def test_recompress_codec_in_footer_and_same_rows(spark, base, codec, footer):
    out = os.path.join(base, "copy-" + codec)
    back = records.recompress(spark, records.scan_keyed_records(spark, base), out, codec)
    original = records.scan_keyed_records(spark, base)
    assert back.schema.simpleString() == original.schema.simpleString()
    assert sorted(map(repr, back.collect())) == sorted(map(repr, original.collect()))
    for f in glob.glob(os.path.join(out, "*.parquet")):
        meta = pq.ParquetFile(f).metadata
        if meta.num_row_groups:
            assert meta.row_group(0).column(0).compression == footer


def test_unknown_codec_fails_before_writing(spark, base):
    out = os.path.join(base, "never")
    with pytest.raises(ValueError):
        records.recompress(spark, records.scan_keyed_records(spark, base), out, "lz77")
    assert not os.path.exists(out)


def test_cluster_keeps_rows_and_keys_contiguous_in_one_file(spark, base):
    out = os.path.join(base, "clustered")
    back = records.cluster_records(spark, records.scan_keyed_records(spark, base), out, num_files=3,
                                   row_group_bytes=1 << 16)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, records.scan_keyed_records(spark, base).collect()))
    seen_in = {}
    for f in sorted(glob.glob(os.path.join(out, "*.parquet"))):
        keys = [(r["field1"], r["field2"]) for r in pq.read_table(f, columns=["field1", "field2"]).to_pylist()]
        runs = [k for i, k in enumerate(keys) if i == 0 or keys[i - 1] != k]
        assert len(runs) == len(set(runs)), "a key is split into two runs"
        order = [((a is not None), a or "", (b is not None), b or 0) for a, b in runs]
        assert order == sorted(order), "runs are not in ascending key order"
        for k in runs:
            assert k not in seen_in, "a key spans two files"
            seen_in[k] = f
    assert (None, 2) in seen_in and ("null", 10) in seen_in and ("", None) in seen_in


def test_dedupe_and_key_counts(spark, base):
    assert records.dedupe_keyed_records(spark, base).count() == 7
    counts = {(r.field1, r.field2): (r.rows, r.records)
              for r in records.keyed_records_key_counts(spark, base).collect()}
    assert counts[("K", 2)] == (3, 2)
    assert counts[(None, 2)] == (1, 1) and counts[("null", 10)] == (1, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_export_round_trips_every_stored_record(spark, scale):
    from linesmith.sinks import csv_text_columns
    from tests.compare import data_dir, spark_rows

    base = data_dir(scale)
    exported = records.parquet_to_csv(spark, base)
    expected = csv_text_columns(records.scan_keyed_records(spark, base))
    assert spark_rows(exported) == spark_rows(expected)


def test_export_and_copy_do_not_shuffle(spark, base):
    from linesmith.sinks import csv_text_columns

    scan = records.scan_keyed_records(spark, base)
    for df in (scan, csv_text_columns(scan)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan, plan


def test_scan_skips_markers_and_fails_on_unreadable_files(spark, base):
    folder = os.path.join(base, "keyed_records.parquet")
    expected = records.scan_keyed_records(spark, base).count()
    with open(os.path.join(folder, "_SUCCESS"), "w") as fh:
        fh.write("")
    with open(os.path.join(folder, ".hidden"), "w") as fh:
        fh.write("not parquet")
    assert records.scan_keyed_records(spark, base).count() == expected
    # A data file whose bytes are made up for the test and are not Parquet.
    with open(os.path.join(folder, "part-broken.parquet"), "wb") as fh:
        fh.write(b"this is not a parquet file")
    with pytest.raises(Exception):
        records.scan_keyed_records(spark, base).count()


def test_cluster_honours_row_group_size(spark, tmp_path):
    from tests.compare import data_dir

    out = str(tmp_path / "clustered")
    records.cluster_records(spark, records.scan_keyed_records(spark, data_dir("sf0.01")), out,
                            num_files=2, row_group_bytes=64 * 1024).count()
    files = glob.glob(os.path.join(out, "*.parquet"))
    assert 1 <= len(files) <= 2
    groups = [pq.ParquetFile(f).metadata.num_row_groups for f in files]
    assert max(groups) > 1, groups

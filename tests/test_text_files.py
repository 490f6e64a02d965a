from linesmith.plans import scores
from linesmith.sources.lines import read_text_files
from linesmith.sources.scores import classify_score_lines
from linesmith.sources.lines import valid_rows


def test_text_files_keep_order_and_feed_the_parsers(spark, tmp_path):
    folder = tmp_path / "scores"
    folder.mkdir()
    # Score files made up for the test, one with CRLF line ends.
    (folder / "a.tsv").write_bytes(b"Ann\t20\tfemale\t70\r\nBob\t30\tmale\t80\r\n")
    (folder / "b.tsv").write_bytes(b"Cid\t30\tmale\t80\nDee\t19\tfemale\t70\n")
    lines = read_text_files(spark, str(folder))
    ordered = [r.line for r in lines.orderBy("file_name", "line_no").collect()]
    assert [r.file_name.rsplit("/", 1)[1] for r in lines.select("file_name").distinct().orderBy("file_name").collect()] == ["a.tsv", "b.tsv"]
    assert ordered == ["Ann\t20\tfemale\t70", "Bob\t30\tmale\t80", "Cid\t30\tmale\t80", "Dee\t19\tfemale\t70"]
    rows = valid_rows(classify_score_lines(lines), ["line_id", "file_name", "line_no", "name", "age",
                                                     "gender", "score"])
    winners = {(r.band, r.gender): r.name for r in scores.best_per_band(rows).collect()}
    assert winners == {(0, "female"): "Ann", (1, "male"): "Bob"}


def test_text_order_holds_across_many_splits(spark, tmp_path):
    folder = tmp_path / "big"
    folder.mkdir()
    # Numbered lines made up for the test, long enough to span several splits.
    expected = [f"line {i:06d} " + "x" * (i % 50) for i in range(6000)]
    (folder / "one.txt").write_text("\n".join(expected) + "\n", encoding="utf-8")
    key = "spark.sql.files.maxPartitionBytes"
    saved = spark.conf.get(key)
    spark.conf.set(key, "16384")
    try:
        lines = read_text_files(spark, str(folder))
        assert lines.rdd.getNumPartitions() > 4
        got = [r.line for r in lines.orderBy("file_name", "line_no").collect()]
    finally:
        spark.conf.set(key, saved)
    assert got == expected

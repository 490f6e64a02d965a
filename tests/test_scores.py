import pytest

from linesmith.plans import jobs, scores
from tests.lines import line_table, tables

# Score lines made up for the test (names, ages and scores are invented).
SCORES = ["Uma\t20\tfemale\t70", "Eve\t19\tfemale\t60", "Ian\t5\tmale\t-3", "Mia\t21\tfemale\t80",
          "Ada\t50\tfemale\t80", "Zoe\t30\tfemale\t80", "Leo\t50\tmale\t9", "Max\t51\tmale\t100",
          "Ned\t70\tmale\t99"]
WINNERS = ["Uma\tage- 20\tfemale\tscore-70", "Ian\tage- 5\tmale\tscore--3",
           "Mia\tage- 21\tfemale\tscore-80", "Leo\tage- 50\tmale\tscore-9",
           "Max\tage- 51\tmale\tscore-100"]


@pytest.mark.parametrize("ending", ["", "\r"])
def test_top_scorer_fixture(spark, out_dir, ending):
    base = tables(spark, out_dir, score_lines={"s.tsv": [s + ending for s in SCORES]})
    lines = scores.top_scorer_by_band_lines(spark, base).collect()
    by_band = sorted(lines, key=lambda r: (r.band, r.line.split("\t")[2]))
    assert [r.line for r in by_band] == WINNERS


def test_ties_go_to_input_order_not_name(spark, out_dir):
    base = tables(spark, out_dir, score_lines={
        "a.tsv": ["Zed\t30\tmale\t50", "Amy\t31\tmale\t10"],
        "b.tsv": ["Abe\t32\tmale\t50", "Zed\t30\tmale\t50"]})
    (row,) = scores.top_scorer_by_band(spark, base).collect()
    assert (row.name, row.line_id) == ("Zed", 1)


def test_result_does_not_depend_on_splits(spark, out_dir):
    rows = [f"P{i}\t{i % 90}\t{'female' if i % 3 else 'male'}\t{i % 17}" for i in range(400)]
    path = line_table(spark, out_dir + "/score_lines.parquet", {"s.tsv": rows})
    one = sorted(map(tuple, scores.top_scorer_by_band(spark, out_dir).collect()))
    spark.read.parquet(path).repartition(13).write.parquet(out_dir + "/split/score_lines.parquet")
    many = sorted(map(tuple, scores.top_scorer_by_band(spark, out_dir + "/split").collect()))
    assert one == many


def test_dirty_score_lines_rejected_with_reasons(spark, out_dir):
    # Deliberately malformed lines, made up for the test.
    base = tables(spark, out_dir, score_lines={"s.tsv": [
        "Ann\t20\tfemale\t100.5", "Bob\t1e2\tmale\t5", "Cy\t20\tmale\r", "", "Di\t 40 \t f \t 7\textra"]})
    rejected = {r.line: r.reason for r in scores.rejected_score_lines(spark, base).collect()}
    assert rejected == {"Ann\t20\tfemale\t100.5": "bad_score", "Bob\t1e2\tmale\t5": "bad_age",
                        "Cy\t20\tmale\r": "field_count", "": "field_count"}
    (row,) = scores.ingest_score_lines(spark, base).collect()
    assert (row.name, row.age, row.gender, row.score) == ("Di", 40, " f ", 7)


def test_top_k_and_ties(spark, out_dir):
    base = tables(spark, out_dir, score_lines={"s.tsv": [
        "A\t30\tm\t9", "B\t30\tm\t9", "C\t30\tm\t8", "D\t30\tm\t7", "E\t10\tm\t1"]})
    ranked = scores.top_k_scorers_by_band(spark, base).orderBy("band", "rank").collect()
    assert [(r.band, r.rank, r.name) for r in ranked] == [(0, 1, "E"), (1, 1, "A"), (1, 2, "B"),
                                                          (1, 3, "C")]
    ties = sorted(r.name for r in scores.top_scorers_with_ties(spark, base).collect())
    assert ties == ["A", "B", "E"]


def test_top_scorer_job_one_folder_per_band(spark, out_dir):
    base = tables(spark, out_dir + "/in", score_lines={"s.tsv": SCORES + ["bad line"]})
    v = jobs.top_scorer_job(spark, base, out_dir + "/out")
    lines = spark.read.text(f"{v}/top_scorer_lines")
    assert sorted(r.band for r in lines.select("band").distinct().collect()) == [0, 1, 2]
    band0 = [r.value for r in spark.read.text(f"{v}/top_scorer_lines/band=0").collect()]
    assert band0 == WINNERS[:2]
    assert jobs.read_quarantine(spark, f"{v}/score_lines").count() == 1

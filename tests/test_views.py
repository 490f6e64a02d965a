from linesmith.plans import stocks
from linesmith.plans.views import register_views
from tests.compare import data_dir, spark_rows


def test_views_answer_sql_like_the_functions(spark):
    base = data_dir("sf0.001")
    names = register_views(spark, base)
    assert "stock_yearly_report" in names
    via_sql = spark.sql("SELECT symbol, year, max_price FROM stock_yearly_report WHERE year >= 2000")
    direct = stocks.stock_yearly_report(spark, base).where("year >= 2000").select("symbol", "year", "max_price")
    assert spark_rows(via_sql) == spark_rows(direct)
    rejected = spark.sql("SELECT table_name, rejected_lines FROM input_quality").collect()
    assert len(rejected) == 6

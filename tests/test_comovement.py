from linesmith.plans import comovement, comovement_sql
from tests.compare import data_dir, diff


def test_peers_are_the_same_however_symbols_are_dealt(spark, monkeypatch):
    monkeypatch.setattr(comovement, "BLOCK_SYMBOLS", 12)
    base = data_dir("sf0.01")
    assert not diff(comovement.symbols_moving_together(spark, base), base, comovement_sql.SYMBOLS_MOVING_TOGETHER_SQL)

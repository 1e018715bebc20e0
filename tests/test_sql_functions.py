"""The registry functions are callable from SQL over the derived views."""

import pytest

from addrsync.functions.sql_functions import register_sql_functions

from registry_fixture import build


def test_functions_answer_from_sql(spark):
    register_sql_functions(spark, build(spark))
    assert spark.sql("SELECT registry_address(50)").first()[0] == "Северная обл., г. Озёрный, пр-кт Мира, д. 7 к. 2, кв. 15"
    assert spark.sql("SELECT registry_address(50, 9)").first()[0] == "кв. 15"
    assert spark.sql("SELECT registry_address(50, 1, NULL)").first()[0] == "Северная, Озёрный, Мира, 7 2, 15"
    assert spark.sql("SELECT registry_address(50, 3, false)").first()[0] == "проспект Мира, дом 7 корпус 2, квартира 15"
    assert spark.sql("SELECT registry_address(50, NULL, false)").first()[0].startswith("Северная область, город Озёрный")
    with pytest.raises(Exception, match="unknown address format: 10"):
        spark.sql("SELECT registry_address(50, 10)").collect()
    below = {r[0] for r in spark.sql("SELECT objectid FROM registry_descendants(20)").collect()}
    assert below == {20, 30, 40, 50}
    above = {r[0] for r in spark.sql("SELECT objectid FROM registry_ancestors(40)").collect()}
    assert above == {10, 20, 30, 40}
    assert spark.sql("SELECT registry_has_ancestor(30, 10), registry_has_ancestor(30, 30)").first() == (True, False)
    toks = [r[0] for r in spark.sql("SELECT token FROM registry_search_document(50) ORDER BY pos").collect()]
    assert toks == ["15", "7", "2", "мира", "озёрный", "северная"]
    assert spark.sql("SELECT registry_short_word('Респ'), registry_short_word('пр-кт')").first() == ("респ.", "пр-кт")

import pytest
from quire.operators.pairs import observed_sum, parse_int_pairs


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_int_pair_parsing(spark):
    got = parse_int_pairs(_lines(spark, ["5", "-1 2 9", "", " \t ", "\t7\t8 \r", "+3  4"])).collect()
    assert sorted((r.first, r.second) for r in got) == [(-1, 2), (3, 4), (5, 0), (7, 8)]
    with pytest.raises(Exception):
        parse_int_pairs(_lines(spark, ["x 1"])).collect()
    with pytest.raises(Exception):
        parse_int_pairs(_lines(spark, ["1 2147483648"])).collect()


def test_observed_sum_passes_rows(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 4)], "first int, second int")
    watched, obs = observed_sum(df, "second")
    assert watched.count() == 4
    assert obs.get == {"total": 10, "pairs": 4}

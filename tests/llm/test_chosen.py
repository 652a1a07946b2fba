"""The texts that models are fitted on, chosen from made-up rows."""

from fundcast.llm.chosen import few_texts


def test_few_texts_are_different_and_bounded(spark):
    # One text holds a third of the rows.
    rows = [("copied", "a")] * 100 + [(f"text {i}", "ab"[i % 2]) for i in range(200)] + [("only", "c")]
    got = few_texts(spark.createDataFrame(rows, "text string, kind string").repartition(5), 20)
    assert len(set(got)) == len(got) == 41
    assert [sum(kind == k for _, kind in got) for k in "abc"] == [20, 20, 1]
    assert set(got) <= set(rows)
    assert few_texts(spark.createDataFrame([], "text string, kind string"), 20) == []

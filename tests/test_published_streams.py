"""What streams publish: fields, limits, whole charts, and a stop at bad records. All ratings are made up."""

import datetime

import pytest
from encore.sources.topics import KafkaTopic, read_topic_stream
from encore.streaming.charts import chart_writer, read_chart

T0 = datetime.datetime(2025, 4, 1)


def test_limit_reaches_the_kafka_reader():
    options = {}

    class Reader:
        def format(self, name):
            return self

        def option(self, name, value):
            options[name] = value
            return self

        def load(self):
            raise RuntimeError("no broker")

    class Session:
        readStream = Reader()

    with pytest.raises(RuntimeError):
        read_topic_stream(Session(), KafkaTopic("host:1", "songs"), max_files_per_trigger=500)
    assert options["maxOffsetsPerTrigger"] == "500"


def test_charts_equal_a_full_ranking(spark, tmp_path):
    path, now = str(tmp_path), {}
    write = chart_writer(path, 3, 2)
    assert read_chart(spark, path) is None
    batches = [{f"s{i}": (i, 1) for i in range(9)}, {"s8": (0, 2), "s1": (9, 1)}, {"s7": (0, 1), "s6": (0, 1), "s5": (1, 2)}, {"new": (50, 6)}, {"s1": (0, 3), "new": (0, 7)}]
    for n, changed in enumerate(batches):
        now |= changed
        rows = [(s, total, count) for s, (total, count) in changed.items()]
        for _ in range(2):  # the second time is a replay
            write(spark.createDataFrame(rows, "songID string, _sum long, numRatings long"), n)
        want = sorted(now, key=lambda s: (-now[s][0] / now[s][1], -now[s][1], s))[:3]
        assert [r["songID"] for r in read_chart(spark, path).orderBy("rank").collect()] == want, n

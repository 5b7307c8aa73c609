"""Writers: outputs land where asked, rejects are kept apart, and an existing output is never replaced."""

import json
import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import exports, sensors, trades
from eventide.sources import delimited, mbox
from eventide.sources.tables import read_table


def test_mail_records_with_rejects(spark, data_root, tmp_path):
    mails = read_table(spark, os.path.join(data_root, "sf0.01"), "mail_records")
    out, rej = str(tmp_path / "records"), str(tmp_path / "rejects")
    exports.write_mail_records(mails, out, rej)
    back = exports.read_mail_records(spark, out)
    refused = spark.read.parquet(rej)
    assert back.count() + refused.count() == mails.count()
    assert refused.filter(F.col("body").contains(mbox.FIELD_SEP)).count() == refused.count()
    with pytest.raises(Exception):
        exports.write_mail_records(mails, out)


def test_late_split_and_routes(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.01")
    tagged = sensors.split_late_rows(spark, data)
    sensors.write_late_split(tagged, str(tmp_path / "all"), str(tmp_path / "late"))
    assert spark.read.parquet(str(tmp_path / "late")).count() == tagged.filter("is_late").count()
    trades.write_routes(trades.route_rows(spark, data), str(tmp_path / "routes"))
    assert {"label=even", "label=odd"} <= set(os.listdir(tmp_path / "routes"))


def test_ranks_as_tab_separated_lines(spark, data_root, tmp_path):
    from pyspark.sql import types as T

    from eventide.plans import graph

    ranks = graph.weighted_pagerank(spark, os.path.join(data_root, "sf0.001"), iterations=3)
    graph.write_ranks(ranks, str(tmp_path / "ranks"))
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("rank", T.DoubleType())])
    back = delimited.read_delimited(spark, str(tmp_path / "ranks"), schema, "\t")
    assert sorted(back.collect()) == sorted(ranks.collect())

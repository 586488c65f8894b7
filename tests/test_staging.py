"""CSV files, the staging run and required inputs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridwright.plans import  warehouse
from gridwright.plans.warehouse import Warehouse
from gridwright.sources.csv_files import read_csv, write_csv

TEXTS = [None, "", " ", "  a ", '"', '""', 'a"b', "\\", '\\"', "a\\", "a,b", "x\ny", "x\r\ny", "\r", "NA", "NaN", "01", "2023-04", "é🙂", "null", "#c", "\t", "'"]


def test_csv_gives_every_text_back(spark, scratch):
    df = spark.createDataFrame([(i, v, v) for i, v in enumerate(TEXTS)], "id int, t string, u string").repartition(3)
    write_csv(df, f"{scratch}/csv", rows_per_file=4)
    back = read_csv(spark, f"{scratch}/csv", df.schema)
    assert [(r.t, r.u) for r in back.orderBy("id").collect()] == [(v, v) for v in TEXTS]


def test_lines_that_do_not_fit_are_kept_or_refused(spark, scratch):
    with open(f"{scratch}/made-up.csv", "w") as fh:
        fh.write("id,t\n1,a\nx,b\n4,d,e\n")
    schema = StructType.fromDDL("id int, t string")
    got = [tuple(r) for r in read_csv(spark, f"{scratch}/made-up.csv", schema, broken="line").collect()]
    assert got == [(1, "a", None), (None, "b", "x,b"), (4, "d", "4,d,e")]
    with pytest.raises(Exception, match="Encountered error while reading"):
        read_csv(spark, f"{scratch}/made-up.csv", schema).collect()


def test_missing_indicator_file_fails_the_query(spark, small_dir):
    wide = Warehouse(spark, small_dir).raw.indicator_wide
    some = wide.where(~F.col("file_name").contains("_gdp_"))
    assert warehouse.require_indicators(wide, wide).count() == wide.count()
    with pytest.raises(Exception, match="no indicator file for: gdp"):
        warehouse.require_indicators(some, some).collect()

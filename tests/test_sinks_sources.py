"""Writers and file readers: round trips through fresh folders."""

import glob
import os

from pyspark.sql import functions as F

from feedlab.plans.feed import FEED_SCHEMA
from feedlab.sinks import catalog, files, keyed
from feedlab.sources import files as file_sources
from feedlab.sources.lines import parse_csv_lines
from tests.conftest import line_table
from tests.test_cleanse import FEED1


def test_text_lines(spark, scratch):
    df = spark.createDataFrame([("1", 2.5, None)], "a string, b double, c string")
    files.write_text(df, f"{scratch}/t1", ["a", "b", "c"], sep=",", parens=True)
    files.write_text(df, f"{scratch}/t2", ["a", "b"], sep="~")
    assert [r.value for r in spark.read.text(f"{scratch}/t1").collect()] == ["(1,2.5,)"]
    assert [r.value for r in spark.read.text(f"{scratch}/t2").collect()] == ["1~2.5"]
    files.write_text(df, f"{scratch}/t2", ["a"], sep="~")  # a rerun replaces the output
    assert [r.value for r in spark.read.text(f"{scratch}/t2").collect()] == ["1"]


def test_json_csv_parquet_round_trips(spark, scratch):
    df = spark.range(20).select(F.col("id").cast("int").alias("a"), (F.col("id") * 1.5).alias("b"))
    files.write_json(df, f"{scratch}/j")
    assert sorted(spark.read.schema(df.schema).json(f"{scratch}/j").collect()) == sorted(df.collect())
    files.write_csv(df, f"{scratch}/c", sep="~")
    back = spark.read.schema(df.schema).csv(f"{scratch}/c", sep="~", header=True)
    assert sorted(back.collect()) == sorted(df.collect())
    files.write_parquet_single(df.repartition(5), f"{scratch}/p")
    assert len(glob.glob(f"{scratch}/p/*.parquet")) == 1
    assert sorted(spark.read.parquet(f"{scratch}/p").collect()) == sorted(df.collect())


def test_a_single_file_is_written_from_packed_rows(spark, scratch):
    # alike rows far apart: the one task that writes them all must get them in far fewer bytes than as rows
    df = spark.range(200_000).select(F.concat(F.lit("https://plans.example/"), F.sha2((F.col("id") % 1000).cast("string"), 256)).alias("url"), (F.col("id") % 7).alias("n"))
    packed = files.write_parquet_packed(df.repartition(8), f"{scratch}/packed", ["url", "n"])
    assert sum(os.path.getsize(p) for p in glob.glob(f"{scratch}/packed/*.parquet")) < 200_000 * 5
    for out, rows, options in (("a", df, {"alike": ["url"]}), ("b", packed, {"packed": True}), ("c", df.where("n > 7"), {})):
        files.write_parquet_single(rows, f"{scratch}/{out}", **options)
        assert len(glob.glob(f"{scratch}/{out}/*.parquet")) == 1
        back = spark.read.parquet(f"{scratch}/{out}")
        assert back.schema == df.schema and back.exceptAll(rows).count() == 0 == rows.exceptAll(back).count()


def test_by_date_folders(spark, scratch):
    df = spark.createDataFrame([(1, "2019-10-01"), (2, "2019-10-02"), (3, None)], "a int, d string") \
        .withColumn("d", F.to_date("d"))
    files.write_by_date(df, f"{scratch}/bd", "d")
    names = sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/bd/d=*"))
    assert names == ["d=2019-10-01", "d=2019-10-02", "d=__HIVE_DEFAULT_PARTITION__"]


def test_external_table_appends(spark, scratch):
    cols = [("a", "int"), ("s", "varchar(5)"), ("n", "bigint")]
    df = spark.createDataFrame([(1, "x", "12"), (2, "yy", "3")], "a int, s string, n string")
    for _ in range(2):
        name = catalog.append_external_table(df, "feedlab_test_db", "t_append", cols, f"{scratch}/tbl",
                                             db_location=f"{scratch}/db")
    rows = spark.table(name).collect()
    assert sorted((r.a, r.s, r.n) for r in rows) == [(1, "x", 12), (1, "x", 12), (2, "yy", 3), (2, "yy", 3)]


def test_keyed_index_upsert(spark, scratch):
    path = f"{scratch}/index"
    keyed.upsert_files(spark.createDataFrame([("tv", 2), ("my", 5)], "chat string, chatcount long"), path, "chat", version=1)
    fresh = spark.createDataFrame([("tv", 7), ("new", 1)], "chat string, chatcount long")
    keyed.upsert_files(fresh, path, "chat", version=2)
    expected = [("my", 5), ("new", 1), ("tv", 7)]
    assert sorted(tuple(r) for r in keyed.read_files_index(spark, path, "chat").collect()) == expected
    keyed.upsert_files(fresh, path, "chat", version=3)  # writing the same rows again changes nothing
    assert sorted(tuple(r) for r in keyed.read_files_index(spark, path, "chat").collect()) == expected


def test_text_and_csv_files_match_line_tables(spark, scratch):
    folder = f"{scratch}/feed"
    os.makedirs(folder)
    with open(f"{folder}/feed1.csv", "w") as fh:
        fh.write("\n".join(FEED1) + "\n")
    lines = file_sources.read_text_lines(spark, folder)
    ordered = [r.value for r in lines.orderBy("line_no").collect()]
    assert ordered == FEED1
    from_files = file_sources.read_csv_typed(spark, folder, FEED_SCHEMA)
    from_lines = parse_csv_lines(line_table(spark, {"feed1": FEED1}), FEED_SCHEMA, header=True, drop_malformed=True)
    assert sorted(map(tuple, from_files.collect()), key=repr) == \
        sorted(map(tuple, from_lines.drop("line_id").collect()), key=repr)
    assert from_files.select("IssuerId").count() == 6
    headerless = file_sources.read_csv_headerless(spark, folder, 5)
    assert headerless.columns == ["_c0", "_c1", "_c2", "_c3", "_c4"]


def test_keyed_index_compaction(spark, scratch):
    path = f"{scratch}/index"
    for v, rows in enumerate([[("a", 1), ("b", 2)], [("a", 3)], [("c", 1)]], start=1):
        keyed.upsert_files(spark.createDataFrame(rows, "chat string, chatcount long"), path, "chat", version=v)
    keyed.compact_files_index(spark, path, "chat", f"{scratch}/compact")
    assert sorted(tuple(r) for r in keyed.read_files_index(spark, f"{scratch}/compact", "chat").collect()) == \
        [("a", 3), ("b", 2), ("c", 1)]
    assert len(glob.glob(f"{scratch}/compact/version=*")) == 1


def test_external_table_keeps_empty_texts_and_carriage_returns(spark, scratch):
    rows = [("", "a\rb"), (None, ' "x", y '), ("null", "")]
    name = catalog.append_external_table(spark.createDataFrame(rows, "a string, b string"), "kept_texts", "t", [("a", "string"), ("b", "string")],
                                         f"{scratch}/table", db_location=f"{scratch}/db")
    assert sorted(map(repr, map(tuple, spark.table(name).collect()))) == sorted(map(repr, rows))


def test_keyed_index_reads_no_version_before_the_last_whole_one(spark, scratch):
    for v in range(keyed.WHOLE_EVERY + 3):
        keyed.upsert_files(spark.createDataFrame([("same", v), (f"id{v}", v)], "id string, n int"), f"{scratch}/index", "id")
    found = {r.id: r.n for r in keyed.read_files_index(spark, f"{scratch}/index", "id").collect()}
    assert found == {"same": v, **{f"id{i}": i for i in range(v + 1)}}
    read = keyed._since_whole(spark, f"{scratch}/index", v)
    assert {r.version for r in read.select("version").distinct().collect()} == set(range(keyed.WHOLE_EVERY, v + 1))

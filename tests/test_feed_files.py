import datetime as dt
import os
import re
import time

from pyspark.sql import functions as F

from feedlab.plans.feed import FEED_COLUMNS
from feedlab.plans.feed_files import NAME, ROW_TYPES, _name_of, load_batches, load_feed_files, merge_by_date
from feedlab.plans.networks import NETWORK_REACH, network_reach, network_views, similar_names
from feedlab.operators.sql import sql_over_views

HEAD = "IssuerId,IssuerId2,BusinessDate,StateCode,SourceName,NetworkName,NetworkURL,custnum,MarketCoverage,DentalOnlyPlan"


def row(issuer, date="2019-10-01", name="Net", state="AL", cust=1):
    return f"{issuer},{issuer},{date},{state},HIOS,{name},https://x,{cust},Yes,No"


def write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_files_load_once_and_in_order(spark, scratch):
    folder, store = f"{scratch}/in", f"{scratch}/store"
    write(folder, "b 1.csv", [HEAD, row(1), row(2), row(2), "", HEAD, "footer count is 3\r"])
    write(folder, "a.csv", [HEAD, row(1) + "\r", "x,y", "footer count is 9", "footer count is   2"])
    first = [tuple(r) for r in load_feed_files(spark, folder, store).orderBy("load_no").collect()]
    assert first == [("a.csv", 1, 2, 2, True, 1, 1, 1), ("b 1.csv", 2, 3, 3, True, 3, 1, 4)]
    assert [tuple(r) for r in load_feed_files(spark, folder, store).orderBy("load_no").collect()] == first
    write(folder, "a0.csv", [HEAD, row(2), row(3)])
    write(folder, "empty.csv", [])
    spark.read.parquet(f"{store}/rows/run=0").write.parquet(f"{store}/rows/run=1")  # left by a run that broke off
    found = [tuple(r) for r in load_feed_files(spark, folder, store).orderBy("load_no").collect()]
    assert found == [*first, ("a0.csv", 3, None, 2, False, 2, 1, 6), ("empty.csv", 4, None, 0, False, 0, 0, 6)]
    assert spark.read.parquet(f"{store}/rows").count() == 6


def test_file_names_are_found_without_a_regex(spark):
    paths = ["file:/in/a 1.csv", "file:/in/part-1.csv", "file:/in/file_name=a.csv/part-0-x=y.txt", "file:/in/b.csv/part-0", "file:/in/k=b.csv", "file:/in/k=/part-0", "/c.csv"]
    found = spark.createDataFrame([(p,) for p in paths], "path string").select("path", _name_of(F.col("path")).alias("name"))
    assert "regexp" not in found._jdf.queryExecution().toString()
    assert {r.path: r.name for r in found.collect()} == {p: re.search(NAME, p)[1] for p in paths}


def test_only_changed_dates_are_rewritten(spark, scratch):
    store = f"{scratch}/store"
    day = [dt.date(2019, 10, d) for d in (1, 2, 3)]
    table = lambda rows: spark.createDataFrame([(i, i, d, None, "s", "n", "u", 1, "Yes", "No") for i, d in rows],
                                               "IssuerId int, IssuerId2 int, BusinessDate date, StateCode string, SourceName string, NetworkName string, NetworkURL string, custnum int, MarketCoverage string, DentalOnlyPlan string")
    files = lambda: {(d, f) for d in os.listdir(store) if "=" in d for f in os.listdir(f"{store}/{d}") if f.endswith(".parquet")}
    assert sorted(map(tuple, merge_by_date(table([(1, day[0]), (1, day[0]), (2, day[1]), (3, None)]), store).collect()), key=str) == \
        sorted([(day[0], 0, 1, 1), (day[1], 0, 1, 1), (None, 0, 1, 1)], key=str)
    before = files()
    assert merge_by_date(table([(1, day[0]), (3, None)]), store).count() == 0 and files() == before
    assert [tuple(r) for r in merge_by_date(table([(1, day[0]), (9, day[1]), (9, day[1])]), store).collect()] == [(day[1], 1, 1, 2)]
    assert {f for f in files() if "10-02" not in f[0]} == {f for f in before if "10-02" not in f[0]}
    assert spark.read.parquet(store).select(*FEED_COLUMNS).count() == 4


def test_many_loads_are_merged_in_few_batches(spark, scratch):
    assert load_batches([5] * 64) == [range(1, 2), range(2, 3), range(3, 5), range(5, 9), range(9, 17), range(17, 33), range(33, 65)]
    assert load_batches([0, 3, 0, 1, 9, 1, 0]) == [range(1, 3), range(3, 6), range(6, 8)]
    assert load_batches([]) == load_batches([0, 0]) == []
    day = [dt.date(2019, 10, d) for d in (1, 2)]
    loads = [(1, 1, day[0]), (1, 1, day[0]), (1, 2, None), (2, 1, day[0]), (2, 3, day[0]), (2, 2, None), (3, 4, day[1]), (3, 3, day[0]), (4, 5, day[0]), (4, 6, None)]
    table = lambda some: spark.createDataFrame([(n, i, i, d, None, "s", "n", "u", 1, "Yes", "No") for n, i, d in some], f"load_no int, {ROW_TYPES}")
    told = lambda *parts: sorted((tuple(r) for i, part in enumerate(parts) for r in merge_by_date(table(part), f"{scratch}/{len(parts)}").collect()), key=str)
    expected = sorted([(1, day[0], 0, 1, 1), (1, None, 0, 1, 1), (2, day[0], 1, 1, 2), (3, day[1], 0, 1, 1), (4, day[0], 2, 1, 3), (4, None, 1, 1, 2)], key=str)
    assert told(loads) == told(loads[:5], loads[5:]) == told(loads[:3], loads[3:6], loads[6:]) == expected


def test_any_statement_over_the_network_views(spark, scratch):
    write(f"{scratch}/feed", "f.csv", [HEAD, row(1, name=" Blue-9 Care "), row(1, name=" Blue-9 Care "), row(2, name="Blue Care", state="ZZ"), row(3, name="7", cust=2)])
    write(f"{scratch}/party", "p.csv", ["AL,Alabama", "AL,Alabama", "1,A,B,30,Chef", "1,A,B,31,Nurse", "2,C,D,50,Chef"])
    views = network_views(spark, f"{scratch}/feed", f"{scratch}/party")
    assert sorted(tuple(r) for r in sql_over_views(spark, views, NETWORK_REACH).collect()) == [("", 1, 1, 1, 1), ("Blue Care", 1, 1, 1, 2)]
    counted = sql_over_views(spark, views, "SELECT clean_network_name('A1  b') AS name, count(*) AS n FROM insurance JOIN states USING (StateCode)")
    assert tuple(counted.first()) == ("A b", 6)


def test_network_reach_parses_the_feed_once(spark, scratch):
    write(f"{scratch}/feed", "f.csv", [HEAD, row("", name=""), row(1, name="Blue"), row(1, name="Blue"), row(2, name="Blue", state="NV"), row(3, name="Blue", state=""), row(4, name="Blue", cust=""), ""])
    write(f"{scratch}/party", "p.csv", ["AL,Alabama", "AL,Alabama", "AL,Ala.", "NV", "1,A,B,30,Chef", "1,A,B,30,Chef", "1,A,B,31,Nurse", ",E,F,31,Pilot", ""])
    reach = network_reach(spark, f"{scratch}/feed", f"{scratch}/party")
    assert sorted(map(tuple, reach.collect()), key=str) == [("Blue", 2, 2, 1, 2), (None, 2, 0, 1, 2)]
    ran = reach._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan text .*/feed\b", ran)) == 1


def test_names_one_character_apart(spark):
    import random

    draw = random.Random(8)
    names = sorted({"".join(draw.choices("ab ", k=draw.randint(1, 5))) for _ in range(150)} | {"long" * 900, "long" * 900 + "x", "lung" + "long" * 899})

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    links = [tuple(r) for r in similar_names(spark.createDataFrame(list(enumerate(names)), "id long, name string")).collect()]
    whole = {i: i for i in range(len(names))}

    def joined(pairs):
        group = dict(whole)
        for a, b in pairs:
            old, new = group[a], group[b]
            group = {k: new if v == old else v for k, v in group.items()}
        return {frozenset(k for k in group if group[k] == v) for v in group.values()}

    assert all(near(names[a], names[b]) for a, b in links)
    assert joined(links) == joined((i, j) for i in range(len(names)) for j in range(i) if near(names[i], names[j]))


def test_work_on_a_name_grows_with_its_length(spark):
    # made-up names: leaving out each character by itself would build 40 GB of text
    long = "ab" * 100_000
    names = spark.createDataFrame([(1, long), (2, long + "c"), (3, "b" + long[1:]), (4, long[::-1] + "cc")], "id long, name string")
    began = time.monotonic()
    assert {frozenset(r) for r in similar_names(names).collect()} == {frozenset((1, 2)), frozenset((1, 3))}
    assert time.monotonic() - began < 60

"""File readers on files the test writes (contents made up for the test)."""
from sluice.sources.files import number_lines, scan_csv, scan_lines, sql_select, watch_lines
from sluice.streaming.replay import run


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_a_large_file_is_numbered_by_several_tasks(spark, tmp_path):
    lines = {name: [f"{name} {'x' * (i * 37 % 90)} {i}" for i in range(1, n)] for name, n in (("a", 9000), ("b", 3), ("c", 4000))}
    for name, text in lines.items():
        write(tmp_path / "big" / name, "\n".join(text))
    write(tmp_path / "big/empty", "")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        assert spark.read.text(str(tmp_path / "big")).rdd.getNumPartitions() > 20
        rows = scan_lines(spark, str(tmp_path / "big")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.path[-1], r.line_no, r.line) for r in rows) == [
        (name, i, line) for name, text in lines.items() for i, line in enumerate(text, 1)]


def test_watched_files_are_read_once_and_numbered(spark, tmp_path):
    write(tmp_path / "in/a/x.txt", "one\ntwo\n")
    s = watch_lines(spark, str(tmp_path / "in"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def start():
        return (s.writeStream.foreachBatch(lambda batch, i: number_lines(batch).write.mode("append").parquet(out))
                .option("checkpointLocation", ck).trigger(availableNow=True).start())

    run(start)
    write(tmp_path / "in/b/y.txt", "three\n")
    run(start)
    assert sorted((r.line_no, r.line) for r in spark.read.parquet(out).collect()) == [(1, "one"), (1, "three"), (2, "two")]


def test_scan_csv_and_sql(spark, tmp_path):
    write(tmp_path / "t/a.csv", "1,ann,30\n2,bo,41\n")
    df = scan_csv(spark, str(tmp_path / "t"), "id int, name string, age int", ["id", "age"])
    got = sql_select(spark, df, "people_rows", "SELECT id, age FROM people_rows WHERE age > 35").collect()
    assert [(r.id, r.age) for r in got] == [(2, 41)]

"""The command-line entry point, run in-process on the test session."""

from conftest import data_dir
from gamelake.__main__ import main
from gamelake.session import session_settings


def test_show_and_merge_store(spark, tmp_path, capsys):
    assert main(["show", "most_popular_sword", "--data", data_dir("sf0.001")]) == 0
    assert "rank" in capsys.readouterr().out
    assert main(["merge-store", "--data", data_dir("sf0.001"), "--out", str(tmp_path / "store")]) == 0
    out = capsys.readouterr().out
    assert "upserts\t" in out and "store\t" in out
    assert spark.read.parquet(str(tmp_path / "store" / "store")).count() > 0


def test_publish_tables_replays_the_offsets_asked_for(spark, tmp_path):
    log = spark.read.parquet(data_dir("sf0.001") + "/event_log.parquet").where("topic = 'events'")
    split = log.where("partition = 0").selectExpr("cast(percentile(offset, 0.5) as bigint)").first()[0]
    out = tmp_path / "tables"
    assert main(["publish-tables", "--data", data_dir("sf0.001"), "--out", str(out),
                 "--starting", f'{{"0": {split}}}', "--ending", f'{{"0": {split + 40}}}']) == 0
    tables = [spark.read.parquet(str(out / name)).select("partition", "offset")
              for name in ("sword_events", "guild_events", "money_events", "corrupt_records")]
    got = tables[0].union(tables[1]).union(tables[2]).union(tables[3])
    offsets = {r.offset for r in got.where("partition = 0").collect()}
    assert offsets and min(offsets) >= split and max(offsets) < split + 40
    assert got.where("partition = 1").count() > 0


def test_hive_catalog_is_an_option():
    assert session_settings(hive=True)["spark.sql.catalogImplementation"] == "hive"
    assert "spark.sql.catalogImplementation" not in session_settings()

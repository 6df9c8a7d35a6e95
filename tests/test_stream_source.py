from tests.conftest import data_dir
from viewlog.sources.tables import VIEW_EVENTS_SCHEMA, read_view_events
from viewlog.streaming.jobs import stream_table


def test_streams_single_file_and_folder_tables(spark, scratch):
    events = read_view_events(spark, data_dir("sf0.001"))
    events.repartition(3).write.parquet(f"{scratch}/view_events.parquet")
    for folder in (data_dir("sf0.001"), scratch):
        q = (
            stream_table(spark, folder, "view_events", VIEW_EVENTS_SCHEMA)
            .writeStream.format("memory").queryName(f"src_{abs(hash(folder))}")
            .trigger(availableNow=True).start()
        )
        q.awaitTermination()
        assert spark.table(f"src_{abs(hash(folder))}").count() == events.count()

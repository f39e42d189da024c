"""Session settings that the jobs adjust."""

from salesmart.session import ship_package

ARROW_BYTES, PARQUET_ROWS = "spark.sql.execution.arrow.maxBytesPerBatch", "spark.sql.parquet.columnarReaderBatchSize"


def test_rows_move_in_small_parts_where_the_session_sets_no_size(spark):
    session = spark.newSession()
    ship_package(session)
    assert (session.conf.get(ARROW_BYTES), session.conf.get(PARQUET_ROWS)) == ("4m", "512")


def test_sizes_set_by_the_session_stay(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BYTES, "8m")
    session.conf.set(PARQUET_ROWS, "100")
    ship_package(session)
    assert (session.conf.get(ARROW_BYTES), session.conf.get(PARQUET_ROWS)) == ("8m", "100")

"""End-to-end jobs.  Each ``*_job(spark, folder)`` reads the tables it needs from a
folder of Parquet tables and returns the result DataFrame; the functions they
call take DataFrames and can be used on any source."""

from importlib import resources


def reference_sql(name: str) -> str:
    """Plain-SQL statement of what a job returns (``<name>.sql`` beside the jobs).

    The statements are written in the straightforward join-and-window form over
    the raw tables, as an independent check of the Spark plans in the tests.
    """
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()

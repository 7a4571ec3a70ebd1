"""Jobs that load into an external relational database instead of the warehouse."""

import os

from pyspark.sql import DataFrame, SparkSession

from shredline.catalog import POSTS
from shredline.catalog.forum import POST
from shredline.errors import SettingError
from shredline.jobs.common import read_backlog
from shredline.loading.external import load_into_database
from shredline.session import is_local
from shredline.sinks.database import Database
from shredline.sinks.folders import unique_name

DATABASE_URL_KEY = "spark.shredline.database.url"


def publish_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posts into the database at ``spark.shredline.database.url``, and read them back."""
    url = spark.conf.get(DATABASE_URL_KEY, None)
    database = Database(spark, url) if url else create_in_memory_database(spark)
    load_into_database(database, read_backlog(spark, data_dir, POSTS))
    return database.read(POST).drop("etl_row_hash")


def create_in_memory_database(spark: SparkSession) -> Database:
    """Create an in-memory Derby database. Requires local mode, as other processes cannot access it."""
    if not is_local(spark):
        raise SettingError(
            f"set {DATABASE_URL_KEY} to a database that all executors can reach"
        )
    getattr(spark._jvm, "java.lang.System").setProperty(
        "derby.stream.error.file", os.devnull
    )
    url = f"jdbc:derby:memory:{unique_name('trial')};create=true"
    return Database(spark, url)

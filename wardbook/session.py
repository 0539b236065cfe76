"""SparkSession factory with defaults for these jobs. The library itself works in any session."""

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {"spark.sql.session.timeZone": "UTC"}


def get_session() -> SparkSession:
    """Return the active session unchanged, or create a new one.

    In a new session, ``spark-submit`` settings take precedence over ``DEFAULT_SETTINGS``.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName("wardbook")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    submit_conf = spark.sparkContext.getConf()
    for name, value in DEFAULT_SETTINGS.items():
        if not submit_conf.contains(name):
            spark.conf.set(name, value)
    return spark

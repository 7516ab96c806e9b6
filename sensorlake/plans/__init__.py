"""The jobs: each is a function ``(spark, data_dir) -> DataFrame`` over the
sensor tables in ``data_dir``; ``plans/sql`` holds reference SQL for some."""

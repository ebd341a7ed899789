"""The jobs: each is ``job(spark, base_dir, ...) -> DataFrame`` over the raw
tables found below ``base_dir``."""

"""End-to-end jobs. Each public job takes ``(spark, data_dir, **params)``, reads the
stored tables it needs from ``data_dir``, and returns a DataFrame; jobs that
store results write them under a fresh folder of the shared warehouse."""

"""Jobs. Every public job is a function of ``(spark, folder)`` reading the tables of ``folder``."""

"""Jobs over the project tables, one function ``(spark, tables_dir) -> DataFrame`` per job.

Modules by area: ``customers``, ``audit``, ``players``, ``actors``, ``games``,
``arena``, ``web``, ``fire_calls`` and ``flights``; ``catalog`` maps every job
name to its function. Reference SQL for checking a job (run by DuckDB over
the same tables) sits beside the job as an upper-case ``*_SQL`` constant.
"""

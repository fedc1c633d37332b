"""End-to-end jobs. Each module holds DataFrame transforms plus ``*_job(spark, folder)``
entry points that read the landing tables of ``folder`` and return the result."""

"""Complete reports, alerts and change plans over the operational tables.

Each module holds DataFrame functions (tables in, report out) and, beside them,
``*_job(spark, folder)`` functions that read the tables from a folder and run
the report with its standard parameters. Where a report's result can be stated
in SQL, the module also holds that SQL as a constant named for what it computes;
the tests compare the DataFrame result with it.
"""

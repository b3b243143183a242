"""Jobs and reports: each module holds DataFrame transforms plus query
functions of ``(spark, tables_dir)`` that read a table folder and run them."""

"""Jobs: the reports, model builds, checks and loads, one function per job.

Every job takes ``(spark, source_dir)``, reads the stored tables it needs from
``source_dir`` and returns a lazy DataFrame.  Each also has a DataFrame-level twin that
takes its input tables as arguments, for reuse and tests.
"""

"""Jobs and reports, grouped by purpose.

In each subpackage, ``queries`` contains the entry points, which take a SparkSession and a directory
of source tables, and ``sql`` contains the equivalent reference SQL that the tests compare against.
"""

"""Entry points for the jobs and reports that a data team runs.

Each takes a Spark session and the landing directory of input tables, and returns a DataFrame. *Jobs*
also take an ``output_dir``, publish their tables and findings there, and return their main table read
back from storage. Without an ``output_dir``, they publish to a scratch directory that lasts until the
application exits. *Reports* do not publish any output.
"""

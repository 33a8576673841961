"""End-to-end jobs: each reads the tables under a data folder, runs the
operators and returns (or writes) the result.  Functions take
``(spark, data_dir)``; writing jobs also take their output folder."""

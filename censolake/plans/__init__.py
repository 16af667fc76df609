"""Jobs: each takes a session and a dataset folder, reads the stored tables and returns a DataFrame.

Jobs that publish files write below the cluster's shared folder
(``spark.checkpoint.dir``) in a fresh folder per run.
"""

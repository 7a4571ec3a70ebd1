"""The steps of a load, implemented as DataFrame transformations.

Every operator processes all runs of all sources at once, without looping over pages or rows. Only
audit queries that Spark cannot decorrelate are executed once per run.
"""

"""Ready-to-run jobs for the catalog's endpoints.

Each job takes a SparkSession and the landing directory, and returns a DataFrame. Jobs that
publish write to a new warehouse in the cluster's shared directory and never modify their
input. To load into your own warehouse, use :mod:`shredline.loading` or the CLI.
"""

"""Scalar expression builders that use only Spark's built-in functions.

Each takes Spark SQL expression strings and returns one. A fifty-column model needs thousands of
expression nodes; as strings they reach the JVM in a few Py4J calls instead of several per node.
"""

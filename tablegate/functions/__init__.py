"""Spark SQL expression builders that take and return strings, using only built-in functions.

Most expressions are generated once per contract column. A SQL string reaches Spark in one call,
whereas the Column API makes several JVM calls per expression node. On a small delivery, that
overhead took as long as the job itself.
"""

"""Table-agnostic DataFrame transformations that take column names as parameters.

Every operator handles skewed keys. Most are lazy; those that run a Spark job when called
document it.
"""

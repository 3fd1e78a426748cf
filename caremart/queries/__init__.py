"""Every report and job as a function of (spark, folder), where the folder contains an export.

Queries that write use a temporary sandbox and return the data read back from it, so they
can be run on any export without modifying it.

Each module has a companion `<module>_sql.py` with equivalent DuckDB SQL, named after each
function in uppercase. The tests validate the Spark jobs against these reference queries.
"""

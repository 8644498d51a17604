"""Jobs over stored tables: each function takes a session and the folder that
holds the input tables, runs one analysis with its standard parameters and
returns the result as a DataFrame.  Jobs whose result is a table of record
write it under the session's shared folder first and return what they wrote.
"""

"""Jobs over the change feed: landing, bundling, monitoring and state.

Each job has a DataFrame form, taking input DataFrames and returning the result,
and a form taking the session and the folder that holds the tables.
"""

"""The jobs. Each takes a session and the input tables, and returns its result as a DataFrame.

A `.sql` file beside a job states the same result in plain SQL, for readers and for the tests.
"""

"""Ready-made jobs. Each takes a session and a folder of stored tables, and returns its result as a DataFrame.

Jobs that write do so in new folders below the shared checkpoint folder. To choose inputs, outputs or parameters,
call the operator, sink or streaming job that the job names.
"""

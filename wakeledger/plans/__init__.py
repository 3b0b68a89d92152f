"""Jobs. Each takes a session and a folder of input tables (or ``Inputs``) and returns a DataFrame.

Jobs that write files take an ``out`` folder, which defaults to a shared scratch folder that exists
for the lifetime of the application.
"""

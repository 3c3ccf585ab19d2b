"""The batch jobs.

Every job takes a session and the folder of input tables, and returns its result as a DataFrame. A
job that also writes files takes ``output_dir``; without one it writes to a scratch folder that
lasts as long as the application.
"""

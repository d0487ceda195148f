"""Batch jobs.

Every job is a function of a session and `source`, the folder of the input tables, and returns its result as
a DataFrame. A job that also stores something takes `output`, the folder to put it in; without one it uses a
new folder in the cluster's shared scratch space.
"""

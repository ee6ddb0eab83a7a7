"""Warehouse logic as lazy DataFrame transformations. Nothing here performs I/O or triggers a Spark job.

Only the weather code lookup gets a broadcast hint, and only after a size check. Joins where both sides grow with the
number of days use a ``merge`` hint: the inputs are already partitioned and sorted by the join key, and Spark's size
estimate doesn't account for how many daily rows one compressed payload explodes into.
"""

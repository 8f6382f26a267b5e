"""Jobs: each takes a Spark session and the folder holding the input tables.

``reports`` holds read-only reports over the history and the live topic;
``history``, ``gold`` and ``live`` hold the jobs that write tables.
"""

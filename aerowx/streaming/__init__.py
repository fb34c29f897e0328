"""Structured Streaming jobs over landing folders.

* ``ingest``        -- landed records into the partitioned raw layer.
* ``observations``  -- incremental last-write-wins bronze and hourly conditions.
* ``boards``        -- live conditions board and hazard alerts.
* ``verification``  -- verification pairs and the risk board from both feeds.

Every job runs with ``trigger(availableNow=True)``: it takes in what has
landed, then stops, and resumes from its checkpoint on the next run.
"""

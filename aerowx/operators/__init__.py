"""Reusable DataFrame operators.

* ``dedup``      -- last-write-wins per record key; top-1 per group via an
  aggregate joined back.
* ``dimension``  -- joins to dimension tables by their unique key.
* ``intervals``  -- point-in-interval join on (key, time bucket).
* ``sequences``  -- ordered per-key scans split into day chunks and stitched:
  neighbours, running maxima and sums, runs of flagged rows (episodes).
"""

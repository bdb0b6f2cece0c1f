"""crashcube: a road-accident star-schema warehouse built on Spark DataFrames.

Raw accident reports, postal geography and a free-text airport weather log are
turned into seven warehouse tables (one fact, six dimensions) and read back with
mergeable distinct-count sketches, so an accident lasting several days counts once.

Layout:

* ``sources``    -- reading the raw inputs (Parquet tables, regional CSV files,
  the text log) and the warehouse catalog tables (create, reset, append, read).
* ``functions``  -- column-level building blocks: the weather-log grammar,
  calendar helpers and stable surrogate keys.
* ``operators``  -- reusable DataFrame operators that know nothing about
  accidents: nearest-in-time join, band join, day expansion, member sets,
  sketches and dimension merges.
* ``plans``      -- the warehouse itself: staging, the dimension and fact loads,
  the full rebuild, and the analytical and audit queries over it.
* ``streaming``  -- Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"

"""Tables and reports, each a function of DataFrames.

``bronze``, ``silver`` and ``gold`` build the layered tables; ``hazards``,
``verification``, ``risk``, ``summaries``, ``ingestion`` and ``quality``
build analyses on top of them; ``refresh`` and ``incremental`` write the
layers (full refresh, hourly run). ``layers.WeatherLayers`` derives every
layer lazily from one folder of landed tables.

Next to each job, a ``*_SQL`` constant states in DuckDB SQL over the landed
tables what it returns (shared building blocks in ``sqlbase``); the tests
compare the Spark jobs with them.
"""

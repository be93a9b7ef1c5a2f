"""tessel: dense n-dimensional arrays and record rules on Spark DataFrames.

Arrays are stored as *cell tables*: one row per cell with integer coordinate
columns (``i0``, ``i1``, ...) and a value column ``v``, optionally keyed by an
entity column (``matrix_id``, ``image_id``, ...) so that one table holds many
arrays of different shapes.  Every operator is a DataFrame transformation that
Catalyst plans; nothing is collected to the driver.

Subpackages:

* ``tessel.sources``   declared schemas and readers for the input tables
* ``tessel.functions`` column expressions (rounding, guarded math, hashing draws)
* ``tessel.operators`` array and record operators on DataFrames
* ``tessel.plans``     the end-to-end jobs, one function per job
* ``tessel.streaming`` Structured Streaming versions of the record jobs
* ``tessel.tensor``    ``Tensor``, a handle for one array whose shape the driver
  knows, with shape errors raised before any job runs
"""

__version__ = "0.1.0"

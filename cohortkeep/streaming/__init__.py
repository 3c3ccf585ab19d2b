"""Structured Streaming jobs.

Each job keeps its tables in a ``TableStore`` under ``output_dir``, alongside its checkpoint, and
resumes from there on restart. All jobs accept:

* ``files_per_batch``: the maximum number of input files per micro-batch.
* ``interval``: keep running with this trigger interval, such as ``"5 minutes"``. By default a job
  stops after processing all available input and returns its stored table.

No job uses a watermark, because rows can arrive days late and late data must not be dropped.
"""

"""Matrix operators: functions from DataFrames of entries to DataFrames of entries.

Each operator takes ``keys``, the group columns that tell matrices apart (for
example ``["job_id"]``), so that one plan multiplies, compares or reshapes many
matrices at once.  Parameters such as ``blocks`` or ``grid`` are Python ints or
columns present on the operands, so every group may carry its own.
"""

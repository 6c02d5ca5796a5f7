"""Analytic queries composed from operators.

Every query takes DataFrames of flat report columns (as produced by
``fleetpulse.sources``) and returns a DataFrame, so each works on the archive,
on decoded feed messages, on capture files and on streaming snapshots alike.
Only ``landing`` writes: it appends new reports to a landing table.
"""

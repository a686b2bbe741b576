"""Structured Streaming versions of the live jobs.

Every stream lands its micro-batches and re-derives its output only for the
partitions (UTC days or key buckets) that the micro-batch touched, using the
same operators as the batch jobs.  Hence the output after any number of
micro-batches, in any arrival order and however late rows are, equals the
batch job over the rows seen so far.

Exactly-once results: landed rows are appended, and a replayed micro-batch
(after a failure or restart) only adds copies of rows already landed, which
every derivation removes by key; outputs are replaced partition by partition,
so a replay changes nothing in them.  Progress lives in the query's
checkpoint, so a restarted query resumes from the last committed batch.
"""

"""Spark jobs for a school-book voucher programme.

A council funds students by grade; students pay approved bookshops with a
scannable voucher; the council reconciles the payment ledger into registers,
accounting reports and exception lists.  Every job here is a DataFrame (or
Structured Streaming) plan over tables; nothing holds keys or moves money.

Sub-packages:

* ``sources``   – declared table schemas, readers and writers (CSV, Parquet,
  keyed upserts).
* ``functions`` – ``Column -> Column`` helpers (money, dates, payloads,
  policy text, error texts).
* ``operators`` – ``DataFrame -> DataFrame`` building blocks shared by jobs
  (deduplicated transactions, current directories, policy checks,
  settlement, graph hops).
* ``plans``     – the end-to-end jobs, each ``job(spark, tables_dir, ...)``.
* ``streaming`` – Structured Streaming versions of the live jobs.
"""

__all__ = ["config"]

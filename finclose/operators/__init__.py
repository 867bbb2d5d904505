"""DataFrame transformations that can be chained with ``DataFrame.transform``.

Parameter names indicate the expected input. ``journal`` and ``invoices`` are raw rows. ``gl`` is the journal
after ``journal.with_reporting_columns``, and ``ar`` is the invoices after ``invoices.with_reporting_columns``;
the two fact tables can be used instead wherever they have the required columns.

Unless documented otherwise, codes are matched exactly, null codes form their own group, null amounts are
ignored in sums, and rows are not deduplicated.
"""
